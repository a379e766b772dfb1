"""Exact deduplication: a Bloom filter finds the rows that may be repeated, and only they shuffle.

Two texts are equal if they are identical once every run of whitespace is a single space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkdex.session import stored

#: Positions of the broadcast filter.  Its size, 16 MB at most, does not grow with the input.
FILTER_BITS = 1 << 27
_BITMAP = 1 << 15  # positions in one of Spark's bitmaps

EXACT_COPIES_SQL = r"""
WITH prints AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM prints
WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with single spaces, as 32 bytes."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest ``doc_id`` stays.  The first pass sets one bit per
    row in a sparse filter of 32 bits a row and notes the 64-bit words in which a bit was set
    twice.  Those words make a filter of bounded size, which is broadcast.  In the second pass a
    row that misses it is unique and goes straight to the result; only the others are grouped.
    On a corpus so large that the filter fills up, more unique rows take the longer way, with
    the same result.

    Null and empty texts are equal.  Rows that share a ``doc_id`` and a text share their fate.  A
    row without a ``doc_id`` yields to any row with one; a group of only such rows keeps them all.
    """
    prints = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    slots = F.xxhash64("digest")
    words = F.lit(max(1, prints.count() // 2))
    prints = prints.select("doc_id", "digest", F.pmod(slots, words).alias("word"), F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(64)).cast("int").alias("bit"))
    place = F.pmod("word", F.lit(FILTER_BITS))
    twice = (
        prints.groupBy("word")
        .agg(F.count("*").alias("rows"), F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
        .where(F.col("rows") > F.bit_count("bits"))
        .select(place.alias("place"))
        .groupBy(F.expr(f"place div {_BITMAP}").alias("part"))
        .agg(F.bitmap_construct_agg(F.expr(f"place % {_BITMAP}")).alias("bitmap"))
    )
    byte = F.conv(F.hex(F.expr(f"substring(bitmap, cast((place % {_BITMAP}) div 8 + 1 as int), 1)")), 16, 10).cast("int")
    tested = (
        prints.withColumn("place", place)
        .withColumn("part", F.expr(f"place div {_BITMAP}"))
        .join(F.broadcast(twice), "part", "left")
        .select("doc_id", "digest", F.coalesce(F.getbit(byte, (F.col("place") % 8).cast("int")), F.lit(0)).alias("maybe"))
    )
    once = tested.where("maybe = 0").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    maybe = tested.where("maybe = 1").select("doc_id", "digest")
    # The check column is no grouping key, so the join deals both sides out anew and can split a hot text.
    groups = maybe.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.max(F.crc32("digest")).alias("check"))
    repeated = maybe.withColumn("check", F.crc32("digest")).join(groups, ["digest", "check"]).select("doc_id", "keep_id", "group_size", "digest")
    return once.unionByName(repeated).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def exact_copies_report(spark, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
