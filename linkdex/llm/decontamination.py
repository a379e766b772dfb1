"""Finding benchmark text in training documents by winnowing.

A window of ten words is shared if the benchmark holds it word for word.  Of the six five-word
grams in a window, the one with the lowest hash is its fingerprint; a document and an item that
share the window both choose it.  So joining the fingerprints misses no shared window, and the
words around each match tell how far it extends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkdex.llm.words import ALPHANUMERIC, RunHashes, Words, lowest, slices, split
from linkdex.session import stored

WINDOW = 10
GRAM = 5
#: Grams in a window, less the one that matches: words to compare on either side of it.
SIDE = WINDOW - GRAM
#: Positions of the filter that documents are tested against: 2 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 24
_BITMAP = 1 << 15  # positions in one of Spark's bitmaps


def _around(words: Words, at: np.ndarray, pad: int) -> pa.Array:
    """The codes of the words from ``SIDE`` before each gram to ``SIDE`` after it."""
    places = at[:, None] + np.arange(-SIDE, GRAM + SIDE)
    text = words.text_of[at]
    outside = (places < words.first[text][:, None]) | (places >= words.first[text + 1][:, None])
    codes = np.append(words.codes, np.uint64(pad))[np.where(outside, len(words.codes), places)]
    offsets = np.arange(0, codes.size + 1, GRAM + 2 * SIDE, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.ravel().view(np.int64)))


_FOUND = "{id}, n_words long, at long, code long, length int, around array<long>"


def _scan(pad: int, short: list[int] | None = None, bits: np.ndarray | None = None):
    """Fingerprints of items, or of documents if ``bits`` is given: those that it may hold.

    For each length in ``short``, all runs of so many words of a document are fingerprints too.
    Words beyond either end of a text are ``pad``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split(batch.column("text"), ALPHANUMERIC, lower=True)
            runs, left = RunHashes(words.codes), words.left
            grams = runs.windows(GRAM)
            chosen = lowest(grams, SIDE + 1)
            found = [(np.unique(chosen[left[: len(chosen)] >= WINDOW]), grams, 0)]
            if short is None:  # items: those of fewer words than a window are one run
                counts = words.counts
                for n in range(1, WINDOW):
                    found.append((words.first[:-1][counts == n], runs.windows(n), n))
            else:
                found += [(np.flatnonzero(left >= n), runs.windows(n), n) for n in short]
            at = np.concatenate([x for x, _, _ in found])
            codes = np.concatenate([codes[x] for x, codes, _ in found])
            length = np.repeat(np.array([n for _, _, n in found], np.int32), [len(x) for x, _, _ in found])
            if bits is not None:
                place = (codes >> np.uint64(40)).astype(np.int64)
                maybe = (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
                at, codes, length = at[maybe], codes[maybe], length[maybe]
            text = words.text_of[at]
            ids = batch.column(0)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(text)), pa.nulls(len(at), pa.int64()), pa.array(at - words.first[text]), pa.array(codes.view(np.int64)), pa.array(length), _around(words, at, pad)],
                ["id", "n_words", "at", "code", "length", "around"],
            )
            if bits is not None:  # one row for the document itself
                n = len(batch)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(words.counts.astype(np.int64)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.int64()))],
                    ["id", "n_words", "at", "code", "length", "around"],
                )

    return scan


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, item_ids, contaminated`` for each row of ``docs``.

    A window is ten consecutive words of an item, or all words of a shorter one.  ``n_hit`` counts
    the document's words inside any occurrence of a window, ``item_ids`` lists as strings, in
    order, the items with such windows.  Words are letters and digits, A-Z as a-z.  Null texts
    have no words, and no item without words is ever found.  Rows that share a ``doc_id`` are
    counted together, as if each held the hits of all; rows without one only if their texts are equal.

    Documents are tested in one pass against a filter of the benchmark's fingerprints.  Its size
    is fixed; a benchmark that fills it up sends more rows to the join, with the same result.
    """
    return _hits(docs.select(_key(), "text"), benchmark).select("key.doc_id", "n_words", "n_hit", "n_items", "item_ids", "contaminated")


def _key() -> Column:
    """What tells documents apart: ``doc_id``, or a hash of the text for those without.  It is never null."""
    return F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.coalesce(F.xxhash64("text"), F.lit(0))).alias("text_hash")).alias("key")


def _hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The hits of each row of ``key, text``, under its ``key``."""
    key_type, item_type = docs.schema["key"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    items = stored(benchmark.select("item_id", "text").mapInArrow(_scan(1), _FOUND.format(id=f"id {item_type}")), "benchmark-fingerprints")
    place = F.shiftrightunsigned("code", 40)
    parts = items.groupBy(F.expr(f"shiftrightunsigned(code, 40) div {_BITMAP}").alias("part")).agg(F.bitmap_construct_agg(place % _BITMAP).alias("bitmap"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.collect():
        bits[row["part"] * (_BITMAP // 8) :][: _BITMAP // 8] = np.frombuffer(row["bitmap"], np.uint8)
    short = sorted(r["length"] for r in items.select("length").where("length > 0").distinct().collect())
    found = stored(docs.select("key", "text").mapInArrow(_scan(0, short, bits), _FOUND.format(id=f"id {key_type}")), "document-fingerprints")

    same_left = F.expr(f"array_position(transform(sequence(1, {SIDE}), i -> d.around[{SIDE} - i] = b.around[{SIDE} - i]), false)")
    same_right = F.expr(f"array_position(transform(sequence(0, {SIDE - 1}), i -> d.around[{SIDE + GRAM} + i] = b.around[{SIDE + GRAM} + i]), false)")
    reach = lambda first: F.when(first == 0, SIDE).otherwise(first - 1)
    pairs = (
        found.alias("d")
        .join(items.alias("b"), F.expr("d.code = b.code AND d.length = b.length"))
        .select("d.id", "b.id", "d.at", "d.length", reach(same_left).alias("before"), reach(same_right).alias("after"))
        .toDF("key", "item_id", "at", "length", "before", "after")
        .where(f"length > 0 OR before + after >= {WINDOW - GRAM}")
    )
    start, end = F.expr("if(length > 0, at, at - before)"), F.expr(f"if(length > 0, at + length, at + {GRAM} + after)")
    spans = pairs.select("key", start.alias("start"), end.alias("end")).distinct()
    hit = spans.select("key", F.explode(F.sequence("start", F.col("end") - 1)).alias("word")).distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    of = pairs.select("key", F.col("item_id").cast("string").alias("item_id")).distinct().groupBy("key").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    hits = hit.join(of, "key")
    n_hit = F.coalesce("n_hit", F.lit(0))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return (
        found.where("n_words IS NOT NULL")
        .select(F.col("id").alias("key"), "n_words")
        .join(hits, "key", "left")
        .select("key", "n_words", n_hit.alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"), item_ids.alias("item_ids"), (n_hit > 0).alias("contaminated"))
    )


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark."""
    found = _hits(docs.select(_key(), "text"), benchmark).where("contaminated").select(F.col("key").alias("_found"))
    return docs.join(found, _key() == found["_found"], "left_anti")


def benchmark_report(spark, data_dir: str) -> DataFrame:
    """How many words of each document stand in the benchmark, and a digest of the items they are from."""
    hits = benchmark_hits(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    digest = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return hits.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")
