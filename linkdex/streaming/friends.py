"""Streaming friend counts, first-listing days and hourly counts over the friendship log.

Friend counts rest on one state row per linked pair, with a flag for each direction of listing.  A
micro-batch updates the flags of the pairs it mentions and stores only those, so it never reads
edges of earlier batches.  Repeats and late rows set flags that are set already.

First listings are kept per edge as the minimum ``listed_at`` seen so far (streaming
aggregation state); a late row with an earlier time moves its edge to the earlier day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkdex.operators.quality import utc_day
from linkdex.sources.tables import EDGE_LOG_SCHEMA
from linkdex.streaming.state import read_batches, run_available, stream_source, write_batch

PAIR = T.StructType(
    [
        T.StructField("user_a", T.LongType()),
        T.StructField("user_b", T.LongType()),
        T.StructField("a_lists_b", T.BooleanType()),
        T.StructField("b_lists_a", T.BooleanType()),
    ]
)
FIRST = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("friend_id", T.LongType()), T.StructField("first_listed_at", T.TimestampType())]
)


def maintain_friend_counts(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Process the log files available at ``source``; return the current friend counts.

    ``state`` holds the checkpoint and the updated pairs; calling again with the same ``state``
    resumes after the last committed micro-batch.
    """
    friend = F.coalesce("friend_id", "user_id")  # a user who lists nobody is a pair without listings
    pairs = (
        stream_source(spark, source, EDGE_LOG_SCHEMA)
        .select(F.least("user_id", friend).alias("user_a"), F.greatest("user_id", friend).alias("user_b"), (F.col("user_id") < friend).alias("up"), (F.col("user_id") > friend).alias("down"))
        .groupBy("user_a", "user_b")
        .agg(F.bool_or("up").alias("a_lists_b"), F.bool_or("down").alias("b_lists_a"))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{state}/pairs", batch_id)

    run_available(pairs, on_batch, f"{state}/checkpoint", mode="update")
    return friend_counts_view(spark, state)


def friend_counts_view(spark: SparkSession, state: str) -> DataFrame:
    """Current counts per id, from the flags of its pairs."""
    pairs = read_batches(spark, f"{state}/pairs", PAIR).groupBy("user_a", "user_b").agg(F.bool_or("a_lists_b").alias("up"), F.bool_or("b_lists_a").alias("down"))
    ends = pairs.select(F.expr("inline(array(struct(user_a AS user_id, up AS lists, down AS listed), struct(user_b AS user_id, down AS lists, up AS listed)))"))
    return ends.groupBy("user_id").agg(
        F.count_if("lists").alias("n_friends"), F.count_if("listed").alias("n_listed_by"), F.count_if(F.col("lists") & F.col("listed")).alias("n_reciprocal")
    )


def maintain_first_listings(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Process the available log files; return per UTC day the edges first listed then."""
    firsts = (
        stream_source(spark, source, EDGE_LOG_SCHEMA)
        .where(F.col("friend_id").isNotNull())
        .groupBy("user_id", "friend_id")
        .agg(F.min("listed_at").alias("first_listed_at"))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{state}/firsts", batch_id)

    run_available(firsts, on_batch, f"{state}/checkpoint", mode="update")
    return daily_new_view(spark, state)


def daily_new_view(spark: SparkSession, state: str) -> DataFrame:
    """Per day: edges whose earliest listing falls on it, and how many are listed back."""
    stored = read_batches(spark, f"{state}/firsts", FIRST)
    edges = stored.groupBy("user_id", "friend_id").agg(F.min("first_listed_at").alias("first_listed_at"))
    reverse = edges.select(F.col("friend_id").alias("_u"), F.col("user_id").alias("_f"), F.lit(1).alias("_back"))
    flagged = edges.join(reverse, (F.col("user_id") == F.col("_u")) & (F.col("friend_id") == F.col("_f")), "left")
    return flagged.groupBy(utc_day(F.col("first_listed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_new"), F.count("_back").alias("n_reciprocated")
    )


HOURS = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("hour_end", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("n_listings", T.LongType()),
    ]
)


def maintain_hourly_listings(spark: SparkSession, source: str, state: str, watermark: str = "2 days") -> DataFrame:
    """Hourly listing counts per channel; rows that arrived later than ``watermark`` are dropped.

    A row's own delay decides.  So neither the order of the files nor a row with a time in the future
    changes any other count, and no hour ever closes for a row that came in time.  Each micro-batch
    stores its own counts, which are summed when read.
    """
    in_time = stream_source(spark, source, EDGE_LOG_SCHEMA).where(F.expr(f"ingested_at <= listed_at + INTERVAL {watermark}"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("listed_at", "1 hour").alias("hour"), "channel").agg(F.count("*").alias("n_listings"))
        write_batch(counts.select("hour.start", "hour.end", "channel", "n_listings").toDF(*HOURS.names), f"{state}/hours", batch_id)

    run_available(in_time, on_batch, f"{state}/checkpoint")
    return read_batches(spark, f"{state}/hours", HOURS).groupBy("hour_start", "hour_end", "channel").agg(F.sum("n_listings").alias("n_listings"))


def maintain_confirmations(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Process the available log files; return when each friendship became mutual, and who was first.

    The state is one row per pair with both sides' first listing so far.  A late row with an earlier
    time changes its pair, so files may come in any order.
    """
    up = F.col("user_id") < F.col("friend_id")
    firsts = (
        stream_source(spark, source, EDGE_LOG_SCHEMA)
        .where(F.col("user_id") != F.col("friend_id"))
        .groupBy(F.least("user_id", "friend_id").alias("user_a"), F.greatest("user_id", "friend_id").alias("user_b"))
        .agg(F.min(F.when(up, F.col("listed_at"))).alias("by_a"), F.min(F.when(~up, F.col("listed_at"))).alias("by_b"))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{state}/first-listings", batch_id)

    run_available(firsts, on_batch, f"{state}/checkpoint", mode="update")
    stored = read_batches(spark, f"{state}/first-listings", firsts.schema)
    pairs = stored.groupBy("user_a", "user_b").agg(F.min("by_a").alias("by_a"), F.min("by_b").alias("by_b")).where("by_a IS NOT NULL AND by_b IS NOT NULL")
    wait = F.abs(F.unix_micros("by_a") - F.unix_micros("by_b"))
    return pairs.select(
        "user_a",
        "user_b",
        F.when(F.col("by_b") < F.col("by_a"), F.col("user_b")).otherwise(F.col("user_a")).alias("first_by"),
        F.greatest("by_a", "by_b").alias("mutual_since"),
        F.floor(wait / 1_000_000).alias("wait_s"),
    )
