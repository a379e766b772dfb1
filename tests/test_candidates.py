import random
from collections import Counter

import pyarrow as pa
from linkdex.operators.graph import friend_recommendations
from tests.conftest import edge_log


def expected(pairs, max_connector, k):
    edges = set(pairs)
    friends = {u: {b for a, b in edges if a == u != b and (b, a) in edges} for u, _ in edges}
    rows = set()
    for u, own in friends.items():
        met = Counter(x for m in own if len(friends[m]) <= max_connector for x in friends[m])
        met = [(-n, x) for x, n in met.items() if x != u and (u, x) not in edges and (x, u) not in edges]
        rows |= {(u, i, x, -n) for i, (n, x) in enumerate(sorted(met)[:k], 1)}
    return rows


def test_recommendations_for_any_ids_and_for_users_with_many_friends(spark):
    rng = random.Random(8)
    ids = [rng.choice([-(1 << 40), -5, 0, (1 << 31) - 20, (1 << 32) - 20, 1 << 50]) + i for i in range(40)]
    links = [(rng.choice(ids), rng.choice(ids[: 1 + i % 40])) for i in range(160)]
    pairs = links + [(b, a) for a, b in links[20:]]
    got = friend_recommendations(edge_log(spark, pairs).select("user_id", "friend_id").distinct(), max_connector=9, k=3)
    assert {tuple(r) for r in got.collect()} == expected(pairs, 9, 3)
