import datetime as dt
import os
import random

from linkdex.operators import graph as g
from linkdex.operators import text as t
from linkdex.streaming import batches, friends
from linkdex.streaming import text as st
from tests.conftest import line_table

SCHEMA = "user_id bigint, friend_id bigint, listed_at timestamp, ingested_at timestamp, channel string"


def _rows(df):
    return sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def _log(spark, pairs, day):
    ts = dt.datetime(2026, 1, day, 8)
    return spark.createDataFrame([(u, f, ts, ts + dt.timedelta(minutes=3), "app") for u, f in pairs], SCHEMA)


def test_friend_counts_stream_restarts_without_double_counting(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    first = _log(spark, [(1, 2), (1, 3), (1, 2), (4, None)], 1)
    second = _log(spark, [(2, 1), (3, 1), (1, 2), (5, 5)], 2)
    first.write.parquet(os.path.join(landing, "part1"))
    friends.maintain_friend_counts(spark, landing + "/*", state)
    second.write.parquet(os.path.join(landing, "part2"))
    got = _rows(friends.maintain_friend_counts(spark, landing + "/*", state))
    again = _rows(friends.maintain_friend_counts(spark, landing + "/*", state))
    assert got == again == _rows(g.friend_counts(first.unionByName(second)))


def test_index_stream_matches_batch_index(spark, scratch):
    landing, state = os.path.join(scratch, "lines"), os.path.join(scratch, "state")
    a = line_table(spark, ["a,b,a", "b,,c,,", ""], src="x.txt")
    b = line_table(spark, ["b, a,A", "a", ",,,"], src="y.txt")
    a.write.parquet(os.path.join(landing, "p1"))
    st.maintain_inverted_index(spark, landing + "/*", state)
    b.write.parquet(os.path.join(landing, "p2"))
    got = _rows(st.maintain_inverted_index(spark, landing + "/*", state))
    assert got == _rows(t.inverted_index(a.unionByName(b)))
    top = st.maintain_top_tokens(spark, landing + "/*", os.path.join(scratch, "top")).first()
    assert (top.tokens, top.max_count) == (["a", "b"], 3)


def test_first_listing_moves_to_earlier_late_row(spark, scratch):
    landing = os.path.join(scratch, "log")
    on_time = _log(spark, [(1, 2)], 5)
    late = spark.createDataFrame([(1, 2, dt.datetime(2026, 1, 2, 8), dt.datetime(2026, 1, 6, 8), "web")], SCHEMA)
    on_time.write.parquet(os.path.join(landing, "p1"))
    late.write.parquet(os.path.join(landing, "p2"))
    got = friends.maintain_first_listings(spark, landing + "/*", os.path.join(scratch, "s")).collect()
    assert [(r.day, r.n_new, r.n_reciprocated) for r in got] == [(dt.date(2026, 1, 2), 1, 0)]


def test_batch_tables_resume_and_equal_one_shot(spark, scratch):
    log = _log(spark, [(1, 2), (2, 1), (1, 3)], 1).unionByName(_log(spark, [(3, 1), (2, 3), (3, 2), (4, None)], 2)).unionByName(
        _log(spark, [(1, 4), (4, 1), (2, 1)], 3)
    )
    table = os.path.join(scratch, "lists")
    early = log.where("ingested_at < '2026-01-02'")
    batches.upsert_friend_lists(spark, early, table)
    final = _rows(batches.upsert_friend_lists(spark, log, table))
    assert final == _rows(batches.upsert_friend_lists(spark, log, os.path.join(scratch, "fresh")))
    assert dict((r[0], r[1]) for r in final) == {1: (2, 3, 4), 2: (1, 3), 3: (1, 2), 4: (1,)}
    pairs = os.path.join(scratch, "pairs")
    batches.incremental_mutual_friends(spark, early, pairs)
    assert _rows(batches.incremental_mutual_friends(spark, log, pairs)) == _rows(g.mutual_friends(g.edge_set(log)))


def test_batch_tables_take_the_rest_of_a_day_later(spark, scratch):
    morning = _log(spark, [(1, 2), (2, 1), (1, 3)], 1).unionByName(_log(spark, [(2, 3)], 2))
    evening = morning.unionByName(_log(spark, [(5, 1), (1, 5), (5, 2)], 2)).unionByName(_log(spark, [(2, 4), (1, 4)], 1))
    lists, pairs = os.path.join(scratch, "lists"), os.path.join(scratch, "pairs")
    batches.upsert_friend_lists(spark, morning, lists)
    batches.incremental_mutual_friends(spark, morning, pairs)
    got = {r.user_id: r.friends for r in batches.upsert_friend_lists(spark, evening, lists).collect()}
    assert got == {1: [2, 3, 4, 5], 2: [1, 3, 4], 5: [1, 2]}
    assert _rows(batches.incremental_mutual_friends(spark, evening, pairs)) == _rows(g.mutual_friends(g.edge_set(evening)))


def test_daily_merges_equal_one_shot_on_a_random_graph(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "FULL_EVERY", 3)
    rng = random.Random(5)
    # User 0 is a hub; self-loops, repeats and empty lists occur too.
    days = [[(rng.randrange(12), rng.choice([0, None, *range(12)])) for _ in range(14)] + [(0, d)] for d in range(1, 6)]
    log = _log(spark, days[0], 1)
    for day, pairs in enumerate(days[1:], 2):
        log = log.unionByName(_log(spark, pairs, day))
    lists, mutual = os.path.join(scratch, "lists"), os.path.join(scratch, "mutual")
    for day in (1, 2, 5):
        received = log.where(f"day(ingested_at) <= {day}")
        assert _rows(batches.incremental_mutual_friends(spark, received, mutual, days_per_run=1)) == _rows(g.mutual_friends(g.edge_set(received)))
        got = batches.upsert_friend_lists(spark, received, lists, days_per_run=1)
        assert _rows(got) == _rows(batches.upsert_friend_lists(spark, received, os.path.join(scratch, f"fresh{day}")))


def test_a_day_rewrites_only_what_it_changes_and_a_broken_run_is_redone(spark, scratch):
    table = os.path.join(scratch, "mutual")
    first = _log(spark, [(1, 2), (2, 1), (1, 3), (3, 1), (7, 8), (8, 7), (7, 9), (8, 9)], 1)
    log = first.unionByName(_log(spark, [(2, 3), (1, 2)], 2))
    batches.incremental_mutual_friends(spark, first, table)
    # What a run left behind that stopped before its end:
    spark.createDataFrame([(7, 8, [1])], batches.PAIR_ROWS).write.parquet(os.path.join(table, "pairs", "run=1"))
    assert _rows(batches.incremental_mutual_friends(spark, first, table)) == _rows(g.mutual_friends(g.edge_set(first)))
    assert _rows(batches.incremental_mutual_friends(spark, log, table)) == _rows(g.mutual_friends(g.edge_set(log)))
    assert _rows(spark.read.parquet(os.path.join(table, "pairs", "run=1"))) == [(1, 2, (3,)), (2, 3, ())]


def test_days_that_are_due_together_share_a_pass_and_keep_their_own_rows(spark, scratch, monkeypatch):
    passes, gained = [], batches.gained_mutual_friends
    monkeypatch.setattr(batches, "gained_mutual_friends", lambda edges, first: passes.append(first) or gained(edges, first))
    days = [[(1, 2), (2, 1), (1, 3)], [(3, 1), (2, 3), (3, 2), (1, 2)], [(1, 4), (2, 4), (5, 5)]]
    log = _log(spark, days[0], 1).unionByName(_log(spark, days[1], 2)).unionByName(_log(spark, days[2], 3))
    table = os.path.join(scratch, "shared-pass")
    batches.incremental_mutual_friends(spark, log, table, days_per_run=1)
    assert passes == [0]
    for run in range(3):
        received = log.where(f"day(ingested_at) <= {run + 1}")
        stored = batches._current(spark, f"{table}/pairs", batches.PAIR_ROWS, ["user_a", "user_b"], run + 1)
        assert _rows(stored) == _rows(g.mutual_friends(g.edge_set(received)))
