"""Helpers on tables of documents: ids for positions in texts, and joins with hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_id() -> Column:
    """The ``doc_id`` of a document; for one without, a negative number made from its text.

    Positions in texts are kept under this number.  It is never null.
    """
    return F.coalesce(F.col("doc_id").cast("long"), F.least(F.xxhash64("text"), -F.xxhash64("text") - 1))


#: A key is hot if it has more than one in this many rows, so there are never more hot keys than that.
HOT_SHARE = 1000
#: Parts that the rows of a hot key are dealt to.
HOT_PARTS = 64


def spread_join(rows: DataFrame, table: DataFrame, keys: list[str], count: str, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``table`` by ``keys``, with the rows of hot keys spread over many tasks.

    ``table`` has one row per key; its column ``count`` says how many of ``rows`` have that key.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) > total / HOT_SHARE
    hot = F.broadcast(table.where(is_hot & (F.col(count) > HOT_PARTS)).select(*keys, F.lit(HOT_PARTS).alias("_parts")))
    parted = lambda df: df.join(hot, keys, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    dealt = parted(rows).withColumn("_part", F.pmod(F.xxhash64(*rows.columns), "_parts").cast("int")).drop("_parts")
    each = parted(table).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts", count)
    return dealt.join(each, [*keys, "_part"], how).drop("_part")
