"""Packing tokenised documents into as few training sequences as possible.

How many documents have each length says all that packing needs, and there are no more lengths than
tokens in a sequence.  So the packing is planned on those counts, for all documents of a length at
once: a length is completed by one, two or three others that fill the rest exactly, as long as there
are any, and what is left goes where it fits best.  The plan then tells each document its place.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkdex.llm.words import slices, split
from linkdex.session import stored

#: Tokens in a sequence at most.
CAPACITY = 2048
#: The token that ends every document.
END_ID = 0
#: Documents of one length are numbered in groups of about this many, so that no task gets them all.
GROUP_ROWS = 2_000
#: Words whose tokens a Python process remembers at most.
KNOWN_WORDS = 1 << 20
#: Words that are tokenised as one text, and the word that stands after each of them there.
WORDS_AT_ONCE = 200
MARK = "\x01"


class WordTokens:
    """The token ids of texts, found word by word, since no token crosses white space."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._mark_ids = self._encoded([MARK])[0]
        self._forget()

    def _forget(self) -> None:
        """Start with no known words: sorted codes, where the ids of each begin, and how many it has."""
        self._codes, self._begins, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` in a row, and how many each word has.

        Many words are encoded as one text, with a mark after each.  Where a word has the mark's own
        token, the marks don't tell the words apart, so those words are encoded one by one.
        """
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        for group, found in zip(groups, self._encoded(["".join(f"{word} {MARK} " for word in group) for group in groups])):
            marks = found == self._mark_ids[0] if len(self._mark_ids) == 1 else np.zeros(len(found), bool)
            if marks.sum() == len(group):
                ids.append(found[~marks])
                sizes.append(np.diff(np.flatnonzero(marks), prepend=-1) - 1)
            else:
                own = self._encoded(group)
                ids += own
                sizes.append(np.array([len(x) for x in own], np.int64))
        return np.concatenate(ids), np.concatenate(sizes)

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new ``words``, whose ``codes`` are sorted."""
        ids, sizes = self._ids_of(words)
        at = np.searchsorted(self._codes, codes)
        self._codes = np.insert(self._codes, at, codes)
        self._begins = np.insert(self._begins, at, len(self._ids) + np.cumsum(sizes) - sizes)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._ids = np.append(self._ids, ids)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where those of each text begin."""
        words = split(texts)
        own, first, which = np.unique(words.codes, return_index=True, return_inverse=True)
        if len(self._codes) > KNOWN_WORDS:
            self._forget()
        fresh = ~np.isin(own, self._codes, assume_unique=True)
        data, new = words.data.tobytes(), first[fresh]
        self._learn(own[fresh], [data[a:b].decode() for a, b in zip(words.starts[new].tolist(), words.ends[new].tolist())])
        known = np.searchsorted(self._codes, own)
        begins, length = self._begins[known][which], self._sizes[known][which]
        at = np.append(0, np.cumsum(length))
        places = np.repeat(begins - at[:-1], length) + np.arange(at[-1])
        return self._ids[places], at[words.first]


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> WordTokens:
    """One object for a whole Python process, so that tasks share the words that are known."""
    return WordTokens(definition)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids`` of all pieces of ``docs``.

    A document is the ids of its text by the ``tokenizers`` file ``tokenizer``, then one 0.  Only
    one longer than ``capacity`` has several pieces, of which the last may be shorter.  A null text
    is an empty one.  The checksum covers the ids as 32-bit little-endian numbers.
    """
    definition = Path(tokenizer).read_text()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 6 if keep_ids else 5]
    types = [docs.schema["doc_id"].dataType.simpleString(), "int", "long", "long", "long", "array<int>"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        tokens = _word_tokens(definition)
        for batch in slices(batches):
            ids, at = tokens(batch.column("text"))
            rows, found = [], []
            for i in range(len(batch)):
                own = np.append(ids[at[i] : at[i + 1]], np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(own), capacity):
                    piece = own[start : start + capacity]
                    rows.append((i, start // capacity, start, len(piece), crc32(piece)))
                    found.append(piece)
            i, piece, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column("doc_id").take(pa.array(i)), pa.array(piece.astype(np.int32)), *map(pa.array, rest)]
            if keep_ids:
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(scan, ", ".join(f"{n} {t}" for n, t in zip(names, types)))


def _complement(left: np.ndarray, gap: int, most: int = 3) -> tuple[int, ...] | None:
    """At most ``most`` lengths that fill ``gap`` exactly and are still there, the longest first."""
    if gap == 0:
        return ()
    if left[gap]:
        return (gap,)
    there = np.flatnonzero(left[:gap])[::-1]
    if most == 2:
        other = gap - there
        good = there[(left[other] > 0) & ((other != there) | (left[there] > 1))]
        return (int(good[0]), gap - int(good[0])) if len(good) else None
    for length in there[there >= gap / 3]:
        left[length] -= 1
        rest = _complement(left, gap - int(length), 2)
        left[length] += 1
        if rest:
            return (int(length), *rest)
    return None


def packings(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, and how many sequences are packed like that.

    ``counts`` tells how many pieces have each length.  The result has no more entries than a small
    multiple of ``capacity``, however many pieces there are.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    full = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            rest = _complement(left, capacity - longest)
            left[longest] += 1
            if rest is None:
                break
            uses = Counter((longest, *rest))
            times = min(int(left[length]) // n for length, n in uses.items())
            for length, n in uses.items():
                left[length] -= times * n
            full.append(((longest, *rest), times))
    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            gap = min((g for g, there in gaps.items() if there and g >= length), default=None)
            if gap is None:  # a new sequence, and as many pieces of this length as it holds
                each = min(count, capacity // length)
                packed, times = (length,) * each, count // each
                count -= times * each
                gaps[capacity - length * each].append((packed, times))
            else:
                packed, times = gaps[gap].pop()
                taken = min(times, count)
                if times > taken:
                    gaps[gap].append((packed, times - taken))
                gaps[gap - length].append(((*packed, length), taken))
                count -= taken
    return full + [x for there in gaps.values() for x in there]


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` of each; it needs ``doc_id, piece, length, ids_crc32``.

    The pieces of a length are numbered, and the plan has ranges of these numbers.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row a length
    slots, sequence = [], 0
    taken: Counter = Counter()
    for lengths, times in packings(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length << 40 | taken[length], sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    begins, shifts, offsets = np.array(sorted(slots), np.int64).reshape(-1, 3).T

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.asarray(batch.column("number"))
            slot = np.searchsorted(begins, np.asarray(batch.column("length")) << 40 | number, "right") - 1
            columns = [c for c, n in zip(batch.columns, batch.schema.names) if n != "number"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(number + shifts[slot]), pa.array(offsets[slot])], [*names, "sequence_id", "offset"])

    groups = F.broadcast(spark.createDataFrame([(n, c // GROUP_ROWS + 1) for n, c in counts.items()], "length long, groups long"))
    dealt = pieces.join(groups, "length").withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), "groups")).drop("groups")
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "group").count().select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")) - 1
    numbered = dealt.withColumn("number", number).join(starts, ["length", "group"]).select(*pieces.columns, (F.col("before") + F.col("number")).alias("number"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of ``docs`` goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Offsets leave no gaps.  Rows that share a ``doc_id``, or have none, are documents of their own.
    """
    return packed(stored(token_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The sequences themselves: ``sequence_id, ids``, with at most ``capacity`` ids each."""
    pieces = packed(stored(token_pieces(docs, tokenizer, capacity, keep_ids=True), "token-pieces"), capacity)
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(inside, lambda x: x["ids"])).alias("ids"))


def packing_report(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The sequence and the place in it of every document, by the tokenizer file or one in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
