import itertools

import pytest
from pyspark.sql import functions as F

from linkdex.operators import graph as g
from linkdex.operators.components import connected_components
from tests.conftest import adjacency_pairs, edge_log


def _edges(spark, pairs):
    return g.edge_set(edge_log(spark, pairs))


def test_mutual_friends_small_graph(spark):
    got = {(r.user_a, r.user_b): r.mutual for r in g.mutual_friends(_edges(spark, adjacency_pairs())).collect()}
    assert got == {
        (0, 1): [2],
        (0, 2): [1],
        (0, 3): [],
        (1, 2): [0],
        (1, 4): [2],
        (2, 4): [],  # one-sided although both list 1
        (4, 10): [],
    }


def test_self_loops_and_repeats(spark):
    # 1 lists itself, 2 and 3; 2 lists 1 (twice) and 3: both list 1 and 3.
    log = edge_log(spark, [(1, 1), (1, 2), (2, 1), (2, 1), (2, 3), (1, 3), (3, None)])
    got = {(r.user_a, r.user_b): r.mutual for r in g.mutual_friends(g.edge_set(log)).collect()}
    assert got[(1, 2)] == [1, 3]
    assert got[(1, 1)] == []
    log2 = edge_log(spark, [(1, 1), (1, 2), (2, 1), (2, 2)])
    got2 = {(r.user_a, r.user_b): r.mutual for r in g.mutual_friends(g.edge_set(log2)).collect()}
    assert got2[(1, 2)] == [1, 2]
    log3 = edge_log(spark, [(1, 1), (1, 2), (2, 1), (2, 1)])
    got3 = {(r.user_a, r.user_b): r.mutual for r in g.mutual_friends(g.edge_set(log3)).collect()}
    assert got3[(1, 2)] == [1]


def _brute_mutual(adj):
    out = {}
    for u, fs in adj.items():
        for f in fs:
            a, b = min(u, f), max(u, f)
            rec = a != b and b in adj.get(a, set()) and a in adj.get(b, set())
            out[(a, b)] = sorted(set(adj.get(a, ())) & set(adj.get(b, ()))) if rec else []
    return out


def test_mutual_friends_with_a_hub_matches_brute_force(spark):
    # User 0 is a hub listed by (and listing) nearly everyone; the rest is a ring plus chords.
    adj = {u: set() for u in range(60)}
    for u in range(1, 60):
        adj[0].add(u)
        if u % 7:
            adj[u].add(0)
        adj[u].add(1 + u % 59)
        adj[1 + u % 59].add(u)
        if u % 5 == 0:
            adj[u].add((u * 13) % 60)
    pairs = [(u, f) for u, fs in adj.items() for f in fs]
    got = {(r.user_a, r.user_b): r.mutual for r in g.mutual_friends(_edges(spark, pairs)).collect()}
    assert got == _brute_mutual(adj)
    hub = {(r.user_a, r.user_b): r.mutual for r in g.mutual_friends_for_pairs(
        _edges(spark, pairs), g.pairs_with_user(_edges(spark, pairs), 0)).collect()}
    assert hub == {k: v for k, v in got.items() if 0 in k}


def test_pairs_are_keyed_smaller_first(spark):
    rows = g.linked_pairs(_edges(spark, [(20, 3), (3, 20), (5, 5), (7, 9)])).collect()
    assert {(r.user_a, r.user_b, r.reciprocal) for r in rows} == {(3, 20, True), (5, 5, False), (7, 9, False)}


def test_friend_counts(spark):
    log = edge_log(spark, [(1, 2), (2, 1), (1, 3), (1, 1), (4, None), (3, 1), (3, 1)])
    got = {r.user_id: (r.n_friends, r.n_listed_by, r.n_reciprocal) for r in g.friend_counts(log).collect()}
    assert got == {1: (2, 2, 2), 2: (1, 1, 1), 3: (1, 1, 1), 4: (0, 0, 0)}


def test_triangle_law(spark):
    adj = {u: set() for u in range(12)}
    for a, b in itertools.combinations(range(6), 2):
        adj[a].add(b)
        adj[b].add(a)
    adj[6] |= {7}
    adj[7] |= {6, 8}
    adj[8] |= {7}
    adj[9] |= {10}  # one-sided
    pairs = [(u, f) for u, fs in adj.items() for f in fs]
    n = g.triangle_count(_edges(spark, pairs)).first()["n_triangles"]
    assert n == 20
    counts = g.mutual_friend_counts(_edges(spark, pairs))
    reciprocal = g.linked_pairs(_edges(spark, pairs)).where("reciprocal")
    total = counts.join(reciprocal, ["user_a", "user_b"]).agg(F.sum("n_mutual")).first()[0]
    assert total == 3 * n


def test_connected_components_match_union_find(spark):
    pairs = [(1, 2), (2, 3), (10, 11), (12, None), (20, 20)] + [(100 + i, 101 + i) for i in range(40)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for u, f in pairs:
        find(u)
        if f is not None:
            ru, rf = find(u), find(f)
            parent[max(ru, rf)] = min(ru, rf)
    expected = {x: find(x) for x in parent}
    got = {r.user_id: r.component_id for r in connected_components(edge_log(spark, pairs)).collect()}
    assert got == expected


def test_one_sided_edges_and_channels(spark):
    log = edge_log(spark, [(1, 2), (2, 1), (3, 1), (3, 1), (4, 4)])
    rows = g.one_sided_edges(log).collect()
    assert [(r.user_id, r.friend_id) for r in rows] == [(3, 1)]
    ch = g.reciprocity_by_channel(log).first()
    assert (ch.channel, ch.n_edges, ch.n_reciprocated) == ("app", 3, 2)


def test_recommendations_match_brute_force(spark):
    adj = {u: set() for u in range(15)}
    for a, b in [(0, 1), (1, 2), (2, 3), (0, 4), (4, 3), (5, 1), (5, 3), (6, 1), (6, 2), (6, 3), (7, 8)]:
        adj[a].add(b)
        adj[b].add(a)
    adj[9].add(0)  # one-sided listing: 9 and 0 count as linked
    pairs = [(u, f) for u, fs in adj.items() for f in fs]
    got = {(r.user_id, r.rank): (r.candidate_id, r.n_common) for r in g.friend_recommendations(_edges(spark, pairs), 1000, 2).collect()}
    friends = {u: {f for f in fs if u in adj[f]} for u, fs in adj.items()}
    expected = {}
    for u in adj:
        cands = {}
        for m in friends[u]:
            for c in friends[m]:
                if c != u and c not in adj[u] and u not in adj[c]:
                    cands[c] = cands.get(c, 0) + 1
        for rank, (c, n) in enumerate(sorted(cands.items(), key=lambda kv: (-kv[1], kv[0]))[:2], 1):
            expected[(u, rank)] = (c, n)
    assert got == expected


@pytest.mark.parametrize("order", [[1, *range(1000, 1, -1)], list(range(1, 1001))])
def test_long_chains_settle_in_any_order_of_ids(spark, order):
    log = edge_log(spark, list(zip(order, order[1:], strict=False)))
    assert {tuple(r) for r in connected_components(log).collect()} == {(i, 1) for i in order}


def test_degree_distribution_and_pairs_in_either_order(spark):
    log = edge_log(spark, [(1, 2), (2, 1), (1, 3), (2, 3), (3, 3), (4, None), (1, 2)])
    degrees = g.degree_distribution(g.friend_counts(log)).collect()
    assert sorted(map(tuple, degrees)) == [(0, 2), (2, 2)]
    wanted = spark.createDataFrame([(2, 1), (1, 2), (3, 3), (3, 4)], "user_a bigint, user_b bigint")
    asked = g.mutual_friends_for_pairs(g.edge_set(log), wanted).collect()
    assert sorted(map(tuple, asked)) == [(1, 2, [3]), (3, 3, [])]
