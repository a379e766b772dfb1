"""Drawing the documents that look most like a target set, by importance resampling.

Every run of words falls into one of a fixed number of buckets by its CRC.  A bucket's gain is the
logarithm of how much more often the target fills it than the corpus does.  A document's weight is
the sum of its gains; random noise by Gumbel's distribution turns the highest sums into a draw
without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from linkdex.llm.words import slices
from linkdex.session import stored

BUCKETS = 10_000
#: Lengths in words of the shortest and the longest run that is a feature.
RUNS = (1, 1)
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
#: Share of the other documents to draw, in hundredths.
PERCENT = 10
SEED = 2024
#: Longer texts are split into words in parts of about this many bytes, each up to a space.
PART_BYTES = 1 << 18

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: bytes, splitter: pre_tokenizers.Split) -> list[bytes]:
    """The words of a text in UTF-8, cut out at the byte offsets that the splitter returns."""
    out, begin = [], 0
    while begin < len(text):
        end = text.find(b" ", begin + PART_BYTES)
        part = text[begin : len(text) if end < 0 else end]
        begin += len(part) + 1
        cut = PreTokenizedString(part.decode())
        splitter.pre_tokenize(cut)
        out += [part[first:last] for _, (first, last), _ in cut.get_splits("original", "byte")]
    return out


def word_buckets(docs: DataFrame, buckets: int = BUCKETS, runs: tuple[int, int] = RUNS) -> DataFrame:
    """``doc_id, n_words, buckets``: the bucket of every run of words of each row, repeats included.

    Words are letters and digits, A-Z as a-z; every character outside ASCII counts as a letter.  A
    run's words are joined by one space.  A null text has no words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = pre_tokenizers.Split(Regex(_WORD), "removed", invert=True)
        for batch in slices(batches):
            counts, found = [], []
            for text in batch.column("text"):
                words = _words((text.as_py() or "").encode().translate(_LOWER), splitter)
                features = (words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(runs[0], runs[1] + 1))
                counts.append(len(words))
                found.append(np.fromiter((crc32(x) % buckets for x in chain.from_iterable(features)), np.int32))
            at = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), lists], ["doc_id", "n_words", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, buckets array<int>")


def bucket_gains(found: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """The gain of each bucket in thousandths, from tables with a ``buckets`` column of the corpus and of the target."""
    seen = found.select(F.explode("buckets").alias("bucket"), F.lit(0).alias("wanted"))
    seen = seen.unionByName(target.select(F.explode("buckets").alias("bucket"), F.lit(1).alias("wanted")))
    counts = np.zeros((2, buckets))
    for row in seen.groupBy("bucket", "wanted").count().collect():  # at most two rows a bucket
        counts[row["wanted"], row["bucket"]] = row["count"]
    (have, want), (all_have, all_want) = counts + 1, counts.sum(axis=1) + buckets
    return np.floor(1000 * np.log(want * all_have / (have * all_want))).astype(np.int64)


def _weights(found: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` from a table of buckets."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            at = np.asarray(lists.offsets)
            sums = np.append(0, np.cumsum(gains[np.asarray(lists.flatten())]))
            at = at - at[0]
            columns = [batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(at).astype(np.int64)), pa.array(sums[at[1:]] - sums[at[:-1]])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return found.mapInArrow(scan, f"doc_id {found.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the id and the seed, so that reruns agree."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def importance_ranks(
    docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, runs: tuple[int, int] = RUNS, least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs``; only drawn rows have a ``rank``.

    ``target`` is any table with ``text``.  Of the documents with at least ``least_words`` words,
    ``percent`` hundredths are drawn, highest scores first, equal scores by ``doc_id``.  A row
    without a ``doc_id`` comes after those with one.  Rows that share a ``doc_id`` are documents of
    their own.  An empty target favours the rarer buckets; an empty corpus gives an empty result.

    The corpus is split into words once; what follows reads only its buckets.  Ranks come from a
    range partitioning by score, whose parts are counted, so no task sorts the whole table.
    """
    found = stored(word_buckets(docs, buckets, runs), "document-buckets")
    wanted = word_buckets(target.select(F.lit(0).alias("doc_id"), "text"), buckets, runs)
    scored = _weights(found, bucket_gains(found, wanted, buckets)).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    order = [F.desc(F.col("n_words") >= least_words), F.desc("score"), F.asc_nulls_last("doc_id")]
    parts = stored(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "scored-documents")
    per_part = parts.groupBy("part").agg(F.count("*").alias("rows"), F.count_if(F.col("n_words") >= least_words).alias("able"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = per_part.select("part", before.alias("before"), F.floor(F.sum("able").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.join(starts, "part").select("doc_id", "n_features", "weight", "score", F.when(place <= F.col("drawn"), place).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that are drawn; those that share a drawn ``doc_id`` all come along."""
    drawn = importance_ranks(docs, target, **settings).where("rank IS NOT NULL").select("doc_id").distinct()
    return docs.alias("d").join(drawn.alias("r"), F.expr("d.doc_id <=> r.doc_id"), "left_semi")


def resampling_report(spark, data_dir: str) -> DataFrame:
    """How much each document looks like the benchmark texts, and which ones a draw by that picks."""
    return importance_ranks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
