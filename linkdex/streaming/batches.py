"""Arrival-batch maintenance of keyed tables: per-user friend lists and mutual friends.

The log is merged in arrival batches (UTC date of ``ingested_at``), oldest first.  A table is a
folder of runs.  Each run merges the batches that are due, up to ``DAYS_PER_RUN`` of them, and
writes the new rows of the keys they touch; the table is the latest row of each key.  The run's
list of merged batches is written last and commits it:

* after a stop, a rerun starts at the first batch not yet committed, and rows of an unfinished
  run are never read;
* a batch is due again when the log holds more rows for its day than were merged, so a run in
  the middle of a day takes what has arrived, and the next run adds the rest;
* merging a batch again changes nothing, since lists are joined as sets.

Finding the due batches reads one column of the log.  Apart from that, a run reads only the log
rows of its own days and the stored rows, and moves only the stored rows that it changes.  Every
``FULL_EVERY``-th run writes the whole table, so that reading never goes back further.  Mutual
friends of several due runs are found in one pass, which tells in which run each was gained, so a
table that is far behind doesn't go through its edges once a run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkdex.operators.graph import A, B
from linkdex.operators.quality import utc_day
from linkdex.session import fresh_path, stored
from linkdex.streaming.state import exists

#: Days that a run which is behind merges at once.
DAYS_PER_RUN = 30
FULL_EVERY = 20

FRIEND_LISTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("friends", T.ArrayType(T.LongType())),
        T.StructField("n_friends", T.LongType()),
        T.StructField("last_listed_at", T.TimestampType()),
    ]
)

PAIR_ROWS = T.StructType(
    [
        T.StructField("user_a", T.LongType()),
        T.StructField("user_b", T.LongType()),
        T.StructField("mutual", T.ArrayType(T.LongType())),
    ]
)

EDGES = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("friend_id", T.LongType())])


class Batch(NamedTuple):
    """A day of arrivals and the number of its rows."""

    day: dt.date
    rows: int


def arrival_batches(log: DataFrame) -> list[Batch]:
    """The batches of the log, oldest first (one small row per day)."""
    per_day = log.groupBy(utc_day(F.col("ingested_at")).alias("day")).count().orderBy("day").collect()
    return [Batch(*r) for r in per_day]


def _midnight(day: dt.date) -> Column:
    """The start of a UTC day, to compare with a plain column so that Parquet can skip row groups."""
    return F.lit(dt.datetime.combine(day, dt.time(), dt.UTC))


def _read_runs(spark: SparkSession, folder: str, schema: T.StructType, runs: range) -> DataFrame:
    """The rows that ``runs`` wrote, with the column ``run``."""
    full = T.StructType([*schema.fields, T.StructField("run", T.LongType())])
    if not runs:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", folder).parquet(*[f"{folder}/run={run}" for run in runs])


def _current(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str], before: int) -> DataFrame:
    """The latest row of each key, as it was before run ``before``."""
    last_full = max(0, before - 1) // FULL_EVERY * FULL_EVERY
    values = [f.name for f in schema.fields if f.name not in keys]
    rows = _read_runs(spark, folder, schema, range(last_full, before))
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "run").alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])


def _upsert(new: DataFrame, folder: str, schema: T.StructType, keys: list[str], merged: dict[str, Column], run: int) -> None:
    """Write, as run ``run``, the rows of ``new`` merged with the stored rows of the same keys."""
    old = _current(new.sparkSession, folder, schema, keys, run)
    if run % FULL_EVERY:
        old = old.join(new.select(*keys), keys, "left_semi")
    rows = old.select(*new.columns).unionByName(new).groupBy(*keys).agg(*[c.alias(name) for name, c in merged.items()])
    rows.write.mode("overwrite").parquet(f"{folder}/run={run}")


def _all_of(lists: str) -> Column:
    """The sorted distinct ids of all lists of a group."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(lists))))


def _merge_due(
    spark: SparkSession, log: DataFrame, table: str, merge: Callable[[DataFrame, range], None], days_per_run: int, runs_at_once: int = 1
) -> int:
    """Merge the due batches; returns the number of runs committed so far.

    ``merge`` gets the log rows of up to ``runs_at_once`` runs with the column ``run``, and the runs.
    The first run that writes a whole table always begins a new call.
    """
    ledger = f"{table}/merged"
    done = spark.read.schema("day date, rows long, run long").parquet(ledger).orderBy("run").collect() if exists(spark, ledger) else []
    first = done[-1].run + 1 if done else 0
    rows_merged = {r.day: r.rows for r in done}
    due = list(batched((b for b in arrival_batches(log) if rows_merged.get(b.day) != b.rows), days_per_run))
    run, end = first, first + len(due)
    while run < end:
        runs = range(run, min(end, run + runs_at_once, (run // FULL_EVERY + 1) * FULL_EVERY))
        some = due[run - first : runs.stop - first]
        days = [b.day for batches in some for b in batches]
        arrived = log.where((F.col("ingested_at") >= _midnight(days[0])) & (F.col("ingested_at") < _midnight(days[-1] + dt.timedelta(days=1))))
        day = utc_day(F.col("ingested_at"))
        of_run = F.lit(runs.start).cast("long")
        for batches in some[1:]:
            of_run += (day >= F.lit(batches[0].day)).cast("long")
        merge(arrived.where(day.isin(days)).withColumn("run", of_run), runs)
        for run, batches in zip(runs, some):
            spark.createDataFrame(list(batches), "day date, rows long").coalesce(1).write.mode("overwrite").parquet(f"{ledger}/run={run}")
        run = runs.stop
    return end


def upsert_friend_lists(spark: SparkSession, log: DataFrame, table: str, days_per_run: int = DAYS_PER_RUN) -> DataFrame:
    """Merge every due arrival batch into the friend-list table at ``table``."""
    lists = f"{table}/lists"

    def merge(arrived: DataFrame, runs: range) -> None:
        new = arrived.groupBy("user_id").agg(F.collect_set("friend_id").alias("friends"), F.max("listed_at").alias("last_listed_at"))
        merged = {"friends": _all_of("friends"), "n_friends": F.size(_all_of("friends")).cast("long"), "last_listed_at": F.max("last_listed_at")}
        _upsert(new, lists, FRIEND_LISTS, ["user_id"], merged, runs.start)

    runs = _merge_due(spark, log, table, merge, days_per_run)
    return _current(spark, lists, FRIEND_LISTS, ["user_id"], runs)


def _touching(edges: DataFrame, new: DataFrame) -> DataFrame:
    """The edges from or to any user of a new edge."""
    ends = new.select(F.explode(F.array("user_id", "friend_id")).alias("user_id")).distinct()
    listing = edges.join(ends, "user_id", "left_semi")
    listed = edges.join(ends.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")
    return listing.unionByName(listed.select(listing.columns)).distinct()


def gained_mutual_friends(edges: DataFrame, first: int) -> DataFrame:
    """``user_a, user_b, run, friend_id``: the mutual friends that pairs gained from run ``first`` on.

    ``edges`` are ``user_id, friend_id, run`` and hold all edges from or to the users of those that came
    from ``first`` on.  A mutual friend is gained in the run that brought the last edge it needs.  Each
    new edge also gives a row without a friend, so that pairs without mutual friends are known.

    Where an edge made two users friends, the shorter of their lists is checked against the other.
    Earlier friends gain someone only when one lists someone new whom the other lists as well.  To find
    it, the new edge is joined to the friends of its user or to the users listing its friend, whichever
    are fewer.
    """
    new = edges.where(F.col("run") >= first)
    listed = new.select(F.least("user_id", "friend_id").alias(A), F.greatest("user_id", "friend_id").alias(B), "run", F.lit(None).cast("long").alias("friend_id"))
    sizes = edges.groupBy("user_id").agg(F.count("*").alias("_size"))
    pairs = edges.join(sizes, "user_id").groupBy(F.least("user_id", "friend_id").alias(A), F.greatest("user_id", "friend_id").alias(B))
    pairs = pairs.agg(F.count("*").alias("_edges"), F.max("run").alias("_since"), F.min(F.struct("_size", "user_id"))["user_id"].alias("user_id"))
    friends = pairs.where("_edges = 2").select("_since", "user_id", F.when(F.col("user_id") == F.col(A), F.col(B)).otherwise(F.col(A)).alias("other"))
    listers = edges.select(F.col("user_id").alias("other"), "friend_id", F.col("run").alias("_other_run"))
    found = friends.where(F.col("_since") >= first).join(edges, "user_id").join(listers, ["other", "friend_id"])
    columns = [F.least("user_id", "other").alias(A), F.greatest("user_id", "other").alias(B)]
    gained = listed.unionByName(found.select(*columns, F.greatest("_since", "run", "_other_run").alias("run"), "friend_id"))
    if not first:
        return gained
    earlier = friends.where(F.col("_since") < first)
    circle = earlier.select("user_id", "other").unionByName(earlier.select(F.col("other").alias("user_id"), F.col("user_id").alias("other")))
    sized = new.join(circle.groupBy("user_id").agg(F.count("*").alias("_circle")), "user_id")
    sized = sized.join(listers.groupBy("friend_id").agg(F.count("*").alias("_listers")), "friend_id")
    from_circle = sized.where("_circle <= _listers").join(circle, "user_id").join(listers, ["other", "friend_id"])
    from_listers = sized.where("_circle > _listers").join(listers, "friend_id").join(circle, ["user_id", "other"], "left_semi")
    return gained.unionByName(from_circle.unionByName(from_listers).select(*columns, F.greatest("run", "_other_run").alias("run"), "friend_id"))


def _write_runs(rows: DataFrame, folder: str, runs: range) -> None:
    """Write the ``rows`` of each of ``runs`` to its own folder."""
    path = fresh_path(rows.sparkSession, "runs")
    rows.write.partitionBy("run").parquet(path)
    there = rows.sparkSession.read.schema(rows.schema).parquet(path)
    for run in runs:
        there.where(F.col("run") == run).drop("run").write.mode("overwrite").parquet(f"{folder}/run={run}")


def _rows_by_run(gained: DataFrame, old: DataFrame, runs: range) -> DataFrame:
    """``user_a, user_b, mutual, run``: the whole list of each pair after every run that changes it."""
    full = runs.start % FULL_EVERY == 0
    gains = gained.groupBy(A, B).agg(F.collect_set(F.struct("run", "friend_id")).alias("gains"))
    both = gains.join(old, [A, B], "full" if full else "left").withColumn("gains", F.coalesce("gains", F.array().cast(gains.schema["gains"].dataType)))
    changed = F.col("gains.run")
    if full:
        changed = F.when(F.col("mutual").isNull(), changed).otherwise(F.array_append(changed, F.lit(runs.start).cast("long")))
    each = both.withColumn("run", F.explode(F.array_distinct(changed)))
    so_far = F.filter("gains", lambda g: (g["run"] <= F.col("run")) & g["friend_id"].isNotNull())["friend_id"]
    known = F.coalesce("mutual", F.array().cast("array<long>"))
    return each.select(A, B, F.array_sort(F.array_union(known, so_far)).alias("mutual"), "run")


def incremental_mutual_friends(spark: SparkSession, log: DataFrame, table: str, days_per_run: int = DAYS_PER_RUN) -> DataFrame:
    """Merge every due arrival batch into the mutual-friends table at ``table``."""
    edges, pairs = f"{table}/edges", f"{table}/pairs"

    def merge(arrived: DataFrame, runs: range) -> None:
        known = _read_runs(spark, edges, EDGES, range(runs.start))
        listed = arrived.where("friend_id IS NOT NULL").groupBy("user_id", "friend_id").agg(F.min("run").alias("run"))
        _write_runs(listed.join(known, ["user_id", "friend_id"], "left_anti"), edges, runs)
        near = new = _read_runs(spark, edges, EDGES, runs)
        if runs.start:
            near = stored(new.unionByName(_touching(known, new)), "touched-edges")
        gained = gained_mutual_friends(near, runs.start)
        _write_runs(_rows_by_run(gained, _current(spark, pairs, PAIR_ROWS, [A, B], runs.start), runs), pairs, runs)

    runs = _merge_due(spark, log, table, merge, days_per_run, FULL_EVERY)
    return _current(spark, pairs, PAIR_ROWS, [A, B], runs)
