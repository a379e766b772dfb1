import datetime as dt
import os
import statistics
from linkdex.streaming import friends

SCHEMA = "user_id bigint, friend_id bigint, listed_at timestamp, ingested_at timestamp, channel string"


def test_hourly_counts_drop_rows_behind_the_watermark(spark, scratch):
    landing = os.path.join(scratch, "log")
    t = dt.datetime(2026, 3, 10, 12, 30)
    first = spark.createDataFrame([(1, 2, t, t, "app"), (1, 3, t, t, "app")], SCHEMA)
    late_ok = t - dt.timedelta(days=1)
    too_late = t - dt.timedelta(days=5)
    second = spark.createDataFrame([(4, 5, late_ok, t, "app"), (6, 7, too_late, t, "app")], SCHEMA)
    first.write.parquet(os.path.join(landing, "p1"))
    state = os.path.join(scratch, "state")
    friends.maintain_hourly_listings(spark, landing + "/*", state)
    second.write.parquet(os.path.join(landing, "p2"))
    got = {(r.hour_start, r.channel): r.n_listings for r in friends.maintain_hourly_listings(spark, landing + "/*", state).collect()}
    assert got == {(dt.datetime(2026, 3, 10, 12), "app"): 2, (dt.datetime(2026, 3, 9, 12), "app"): 1}


def test_hourly_counts_do_not_depend_on_the_number_of_files(spark, scratch):
    t = dt.datetime(2026, 3, 10, 12, 30)
    rows = [(1, 2, t, t, "app"), (4, 5, t - dt.timedelta(days=1), t, "app"), (6, 7, t - dt.timedelta(days=5), t, "app")]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(scratch, "log", "all"))
    counts = friends.maintain_hourly_listings(spark, os.path.join(scratch, "log", "*"), os.path.join(scratch, "one"))
    assert sorted(r.hour_start.day for r in counts.collect()) == [9, 10]


def test_hourly_counts_keep_rows_in_time_whatever_came_before(spark, scratch):
    landing, state = os.path.join(scratch, "log"), os.path.join(scratch, "state")
    t, hour = dt.datetime(2026, 3, 10, 12, 30), dt.timedelta(hours=1)
    for name, listed, arrived in [("future", dt.datetime(2030, 1, 1), t), ("newer", t, t + hour), ("older", t - dt.timedelta(days=30), t - dt.timedelta(days=29))]:
        spark.createDataFrame([(1, 2, listed, arrived, "app")], SCHEMA).write.parquet(os.path.join(landing, name))
        counts = friends.maintain_hourly_listings(spark, landing + "/*", state)
    assert sorted((r.hour_start, r.n_listings) for r in counts.collect()) == [(dt.datetime(2026, 2, 8, 12), 1), (dt.datetime(2026, 3, 10, 12), 1), (dt.datetime(2030, 1, 1), 1)]
