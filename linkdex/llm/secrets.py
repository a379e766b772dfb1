"""Finding secrets: by their form, and by a battery of randomness tests.

Long tokens of no known form are tested for randomness in the encoding that their characters
suggest: chi-squared for a uniform alphabet, the number of runs, and serial correlation.  A token
that passes is a secret only if ordinary text of its length would hardly look so.  The
Benjamini-Hochberg rule keeps the expected share of false finds in a document below one in a
hundred, however many tokens it has.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame

from linkdex.llm.spans import Span, clear_of, span_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
FALSE_FINDS = 0.01
#: How often ordinary tokens change between small letters, capitals and digits, per character; a
#: capital before small letters starts a word and counts once.
CHANGES = 0.15

#: Per cent of the letters of English, German, French and Spanish text, roughly.
_LETTERS = dict(zip("etaniosrlduhcmpgbfwvkyzqjx", (14, 7, 8.5, 7.6, 7.2, 6, 7, 6.5, 4.5, 4.5, 4.3, 3.2, 3, 2.7, 2, 2, 1.5, 1.5, 1.3, 1.2, 1, 1, 0.6, 0.6, 0.4, 0.3), strict=True))
_ENCODINGS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyz234567", "0123456789abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_")


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _encoding(token: str) -> str | None:
    return next((e for e in _ENCODINGS if set(token) <= set(e)), None)


def randomness(token: str) -> float:
    """The probability that a random string in the token's encoding looks no more random than it."""
    token = token.rstrip("=")
    code = _encoding(token)
    if code is None or len(token) < 16:
        return 0.0
    value = [min(code.index(c), 63) / min(len(code), 64) for c in token]
    n, bins = len(value), 4
    counts = [0] * bins
    for v in value:
        counts[int(v * bins)] += 1
    chi = sum((c - n / bins) ** 2 / (n / bins) for c in counts)
    uniform = _two_sided(max(0.0, ((chi / (bins - 1)) ** (1 / 3) - 1 + 2 / (9 * (bins - 1))) / math.sqrt(2 / (9 * (bins - 1)))))
    high = [v >= 0.5 for v in value]
    up = sum(high)
    expected = 1 + 2 * up * (n - up) / n
    spread = math.sqrt(max(1e-9, (expected - 1) * (expected - 2) / (n - 1)))
    runs = _two_sided((1 + sum(a != b for a, b in zip(high, high[1:], strict=False)) - expected) / spread) if 0 < up < n else 0.0
    mean = sum(value) / n
    square = sum((v - mean) ** 2 for v in value) or 1.0
    serial = _two_sided(math.sqrt(n) * sum((a - mean) * (b - mean) for a, b in zip(value, value[1:], strict=False)) / square)
    return min(1.0, 3 * min(uniform, runs, serial))


def _as_small_text(token: str) -> float:
    """How much likelier a token without capitals is as text than as a random string, by its letters and changes of kind.

    By Markov's inequality text has a ratio this low with at most that probability.
    """
    token = token.rstrip("=")
    kind = ["a" if c.isalpha() else "0" if c.isdigit() else "-" for c in token]
    changes = sum(a != b for a, b in zip(kind, kind[1:], strict=False))
    ratio = changes * math.log(CHANGES) + (len(token) - 1 - changes) * math.log(1 - CHANGES)
    ratio += sum(math.log(_LETTERS.get(c, 10 if c.isdigit() else 20) / 100) for c in token)
    return math.exp(min(0.0, ratio + len(token) * math.log(len(_encoding(token) or token))))


def as_text(token: str) -> float:
    """The probability that ordinary text of this length looks as random, by its letters or its kinds of characters.

    Capitals are judged as the same small letters.  Taking the better of two tests doubles it.
    """
    letters = _as_small_text(token.lower()) if any(c.isalpha() for c in token) else 1.0
    return letters if token.islower() else min(1.0, 2 * min(letters, _by_changes(token)))


def _by_changes(token: str) -> float:
    """The probability that ordinary text of this length changes between kinds of characters as often."""
    kind = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in token]
    changes, n = sum(a != b and a + b != "Aa" for a, b in zip(kind, kind[1:], strict=False)), len(token) - 1
    if changes <= n * CHANGES:
        return 1.0
    share = changes / n  # Chernoff's bound on the binomial tail
    tail = share * math.log(share / CHANGES) + ((1 - share) * math.log((1 - share) / (1 - CHANGES)) if share < 1 else 0)
    return math.exp(-n * tail)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """The spans of known forms, and those of random tokens elsewhere."""
    base: list[Span] = []
    if ":" in text or "=" in text:
        base += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    base += [("access", *m.span()) for m in ACCESS.finditer(text)]
    base += [("hex", *m.span()) for m in HEX.finditer(text)]
    clear = clear_of(base)
    tested = sorted((as_text(m[0]), m.span()) for m in TOKEN.finditer(text) if clear(*m.span()))
    last = max((i for i, (p, _) in enumerate(tested, 1) if p <= FALSE_FINDS * i / len(tested)), default=0)
    return base, [("random", *span) for _, span in tested[:last] if randomness(text[slice(*span)]) >= 0.01]


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for each row of ``docs``.

    Counts and digest are about the known forms; ``spans`` also has random tokens, as ``random``.
    A null text has none.
    """
    return span_table(docs, KINDS, find_secrets, by_start=True).drop("n_random")


def secrets_report(spark, data_dir: str) -> DataFrame:
    """Where passwords, keys and other secrets stand in each document."""
    return secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
