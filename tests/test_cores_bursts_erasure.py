import datetime as dt
import os
import random

import pytest

from linkdex.operators.bursts import listing_bursts
from linkdex.operators.cores import friend_cores
from linkdex.operators.erasure import ids_left
from linkdex.streaming.friends import maintain_confirmations
from tests.conftest import edge_log, line_table

SCHEMA = "user_id bigint, friend_id bigint, listed_at timestamp, ingested_at timestamp, channel string"


def peeled(pairs):
    """Cores by taking away the users with the fewest friends one after another."""
    listed = {(u, f) for u, f in pairs if f is not None and u != f}
    ids = {x for p in pairs for x in p if x is not None}
    friends = {u: {f for f in ids if (u, f) in listed and (f, u) in listed} for u in ids}
    core, k = {}, 0
    while friends:
        u = min(friends, key=lambda x: len(friends[x]))
        k = max(k, len(friends[u]))
        core[u] = k
        for f in friends.pop(u):
            friends[f].discard(u)
    return core


def test_cores_equal_peeling(spark):
    rng = random.Random(3)
    dense = [(a, b) for a in range(6) for b in range(6)]
    chain = [p for i in range(20, 45) for p in ((i, i + 1), (i + 1, i))]
    loose = [p for _ in range(120) for a, b in [(rng.randrange(40), rng.randrange(40))] for p in ((a, b), (b, a))]
    pairs = dense + chain + loose + [(90, None), (91, 1), (92, 92)] + [p for i in range(45) for p in ((99, i), (i, 99))]
    got = {r.user_id: r.core for r in friend_cores(edge_log(spark, pairs)).collect()}
    assert got == peeled(pairs)
    assert friend_cores(edge_log(spark, [(1, 2), (3, None)])).where("core <> 0").count() == 0


def test_bursts_cross_midnight_and_end_before_24_hours(spark):
    start = dt.datetime(2026, 1, 1, 20)
    hours = [0, 5, 23, 24, 200, 201, 224]  # three friends in the first 24 hours, three in the last
    rows = [(1, i + 2, start + dt.timedelta(hours=h), start, "app") for i, h in enumerate(hours)]
    rows += [(1, 2, start + dt.timedelta(hours=201), start, "app"), (1, 1, start, start, "app"), (2, None, start, start, "app")]
    assert [tuple(r) for r in listing_bursts(spark.createDataFrame(rows, SCHEMA)).collect()] == [(1, start, 3)]


def test_bursts_equal_counting_each_span_without_summing_each_anew(spark):
    rng, start = random.Random(5), dt.datetime(2026, 1, 1)
    rows = [(rng.randrange(3), 10 + i, start + dt.timedelta(hours=rng.randrange(200)), start, "app") for i in range(150)]
    expected = {}
    for user in range(3):
        at = [r[2] for r in rows if r[0] == user]
        n, before = max((sum(t <= x < t + dt.timedelta(days=1) for x in at), start - t) for t in at)
        expected[user] = (start - before, n)
    bursts = listing_bursts(spark.createDataFrame(rows, SCHEMA))
    assert {r.user_id: (r.burst_start, r.n_new) for r in bursts.collect()} == expected
    assert "RangeFrame" not in bursts._jdf.queryExecution().toString()  # its time grows with the square of a day's listings


def test_late_row_changes_a_stored_confirmation(spark, scratch):
    def landed(name, rows):
        at = lambda h: dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)
        spark.createDataFrame([(u, f, at(h), at(h), "app") for u, f, h in rows], SCHEMA).write.parquet(os.path.join(scratch, "log", name))
        return [(r.user_a, r.user_b, r.first_by, r.wait_s) for r in maintain_confirmations(spark, os.path.join(scratch, "log", "*"), os.path.join(scratch, "state")).collect()]

    assert landed("p1", [(1, 2, 5), (3, 3, 1), (4, None, 1)]) == []
    assert landed("p2", [(2, 1, 7)]) == [(1, 2, 1, 7200)]
    assert landed("p3", [(2, 1, 4), (1, 2, 9)]) == [(1, 2, 2, 3600)]


def test_ids_left_are_found_without_moving_the_log(spark):
    log = spark.range(10_000_000).selectExpr("id % 3 AS user_id", "id AS friend_id")
    erased = spark.range(2, 11, 3)
    left = ids_left(log, line_table(spark, ["8,a"]), line_table(spark, ["1\t5"]), erased)
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [id" in plan and "SortMergeJoin" not in plan
    assert sorted(r.id for r in ids_left(log.limit(3), line_table(spark, ["8,a"]), line_table(spark, ["1\t5"]), erased).collect()) == [2, 5, 8]
