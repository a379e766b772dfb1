"""Word splitting and hashing of whole Arrow batches with numpy, without a Python loop per word.

Hashes are polynomials modulo 2**64 over bytes (for words) or over word hashes (for runs of
words).  Prefix sums make the hash of any run one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

SPACES = bytes([0x20, *range(0x09, 0x0E)])


def _byte_class(inside: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(inside)] = True
    return table


#: Words are whatever stands between spaces, tabs and line ends.
SPACED = _byte_class(set(range(256)) - set(SPACES))
#: Words are letters and digits; every character outside ASCII counts as a letter.
ALPHANUMERIC = _byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = (tables[0], tables[1])
    return _powers[0][:n], _powers[1][:n]


class RunHashes:
    """Hashes of runs ``[start, end)`` of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        return mixed((self._sums[end] - self._sums[start]) * self._down[start] + length)

    def windows(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` codes, by its start."""
        n = max(0, len(self._sums) - length)
        return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n] + np.uint64(length))


@dataclass
class Words:
    """The words of some texts in a row; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    codes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @property
    def left(self) -> np.ndarray:
        """How many words each text still has from each word on, that word included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.codes))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; a null has none."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def split(texts: pa.Array, inside: np.ndarray = SPACED, lower: bool = False) -> Words:
    """The words of ``texts``: longest runs of bytes of the class ``inside``, A-Z as a-z if ``lower``."""
    data, at = utf8(texts)
    here = inside[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[at] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = here
    here = np.append(here, False)
    starts = np.flatnonzero(here & (~before | fresh))
    ends = np.flatnonzero(before & (~here | fresh))
    codes = RunHashes((_LOWER_CODES if lower else _BYTE_CODES)[data])(starts, ends)
    return Words(codes, np.searchsorted(starts, at), starts, ends, data)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one longer text."""
    for batch in batches:
        _, at = utf8(batch.column(text))
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def lowest(codes: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` codes, the position of its lowest; the leftmost of equals.

    The choice depends on the window's codes alone, so equal windows choose alike.
    """
    if len(codes) < width:
        return np.zeros(0, np.int64)
    bits = np.uint64(30)  # for the position; fixed, so that equal windows see equal codes everywhere
    keys = (codes >> bits << bits) | np.arange(len(codes), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    n = len(codes) - width + 1
    keys = np.minimum(keys[:n], keys[width - size : width - size + n])
    return (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
