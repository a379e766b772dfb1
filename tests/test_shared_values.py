import random

import pytest

from linkdex.operators import graph as g


def shuffled_rows(plan):
    """Rows that the exchanges of a finished plan have written."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_lists_are_shuffled_whole(spark):
    edges = spark.range(1600).selectExpr("id div 40 AS user_id", "id % 40 AS friend_id").where("user_id <> friend_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = g.mutual_friends(edges)
        assert {len(r.mutual) for r in found.collect()} == {38}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    pairs, values_a_pair = 780, 39
    assert shuffled_rows(found._jdf.queryExecution().executedPlan()) < pairs * values_a_pair / 2
