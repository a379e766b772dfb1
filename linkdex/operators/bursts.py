"""Listing bursts: the busiest 24 hours of each user, to spot automated or hijacked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def listing_bursts(log: DataFrame) -> DataFrame:
    """``user_id, burst_start, n_new``: the 24 hours with the most new friends; the earliest of equals.

    A friend is new when first listed, and spans begin at such moments.  A span has what is left of its
    first day and the start of the next one, up to the same time.  So one running sum by time of day
    counts all spans of a user's day: the next day's friends come in while the day's own go out.
    """
    first = log.where("friend_id <> user_id").groupBy("user_id", "friend_id").agg(F.unix_micros(F.min("listed_at")).alias("at")).where("at IS NOT NULL")
    day, time = F.floor(F.col("at") / F.lit(DAY_MICROS)), F.pmod("at", F.lit(DAY_MICROS))
    change = F.expr("inline(array(named_struct('day', day, 'change', -1L), named_struct('day', day - 1, 'change', 1L)))")
    near = first.select("user_id", "at", day.alias("day"), time.alias("time")).select("user_id", "at", "time", change)
    # Of friends who were new at the same moment, the first row has the right sum and the others less.
    so_far = Window.partitionBy("user_id", "day").orderBy("time", "change").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = near.withColumn("more", F.sum("change").over(so_far) + 1).where("change < 0")
    best = F.max(F.struct("more", (-F.col("at")).alias("before"))).alias("best")
    days = spans.groupBy("user_id", "day").agg(F.count("*").alias("n"), best).select("user_id", (F.col("n") + F.col("best.more")).alias("n"), "best.before")
    top = days.groupBy("user_id").agg(F.max(F.struct("n", "before")).alias("top"))
    return top.select("user_id", F.timestamp_micros(-F.col("top.before")).alias("burst_start"), F.col("top.n").alias("n_new"))
