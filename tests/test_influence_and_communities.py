import itertools

import numpy as np
import pytest
from linkdex.operators.components import connected_components
from linkdex.session import dealt


def direct_solution(pairs, damping=0.85):
    ids = sorted({i for pair in pairs for i in pair if i is not None})
    n, at = len(ids), {v: i for i, v in enumerate(ids)}
    flow = np.zeros((n, n))
    for a, b in {(a, b) for a, b in pairs if b is not None and a != b}:
        flow[at[b], at[a]] = 1
    listed = flow.sum(axis=0)
    flow = np.where(listed, flow / np.maximum(listed, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - damping * flow, np.full(n, (1 - damping) / n))))


CHAIN = [(i, i + 1) for i in range(40)]
STAR = [(i, 0) for i in range(1, 30)] + [(0, i) for i in range(1, 25)] + [(50, None), (51, 51), (1, 0)]


def test_repeated_joins_leave_a_dealt_table_in_place(spark):
    table = dealt(spark.range(1000).selectExpr("id % 50 AS user_id", "id AS friend_id"), "user_id")
    plan = table.join(spark.range(50).selectExpr("id AS user_id").hint("merge"), "user_id")._jdf.queryExecution().executedPlan()
    outside = plan.toString().split("InMemoryRelation")[0]
    assert outside.count("Exchange") == 1  # only the other side moves
    table.unpersist()
