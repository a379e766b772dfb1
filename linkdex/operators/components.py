"""Connected components by randomised contraction.

Each round every vertex joins the neighbour, or itself, that comes first in a random order, and
then takes over that vertex's own choice.  The vertices that were chosen are the next round's
graph.  A fresh order every second round makes a constant share of the vertices go whatever the
graph's shape, so long chains in any order of ids settle in a logarithmic number of rounds.  The
round that keeps its order finishes stars: their first vertex is the centre by then.  There is no
limit on the rounds.

Each round's tables are written to the session's shared folder, which cuts the lineage: a lost
executor recomputes at most one round, and plans do not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex.session import stored


def component_labels(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links`` (two id columns, any direction, no nulls).

    ``component_id`` is the smallest id of the component.  Links from an id to itself are ignored.
    """
    both = F.expr("inline(array(named_struct('a', a, 'b', b), named_struct('a', b, 'b', a)))")
    links = stored(links.toDF("a", "b").where("a <> b").select(both).distinct(), "component-links")
    steps = []
    while not links.isEmpty():
        turn = F.lit(len(steps) // 2)
        first = F.min(F.struct(F.xxhash64("b", turn).alias("rank"), F.col("b").alias("id")))
        own = F.struct(F.xxhash64("a", turn).alias("rank"), F.col("a").alias("id"))
        chosen = links.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("id"), F.least("first", own)["id"].alias("root"))
        step = stored(chosen.join(chosen.toDF("root", "next"), "root").select("id", F.col("next").alias("root")), "component-step")
        links = links.join(step.toDF("a", "c"), "a").join(step.toDF("b", "d"), "b").where("c <> d")
        links = stored(links.select(F.col("c").alias("a"), F.col("d").alias("b")).distinct(), "component-links")
        steps.append(step)
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    labels = steps.pop()
    while steps:
        labels = steps.pop().join(labels.toDF("root", "last"), "root", "left").select("id", F.coalesce("last", "root").alias("root"))
    smallest = labels.groupBy("root").agg(F.min("id").alias("component_id"))
    return stored(labels.join(smallest, "root").select("id", "component_id"), "component-labels")


def connected_components(log: DataFrame) -> DataFrame:
    """``user_id, component_id`` for every id of the log (user or non-null friend)."""
    labels = component_labels(log.where("friend_id IS NOT NULL").select("user_id", "friend_id"))
    ids = log.select(F.explode(F.array("user_id", "friend_id")).alias("id")).where("id IS NOT NULL").distinct()
    return ids.join(labels, "id", "left").select(F.col("id").alias("user_id"), F.coalesce("component_id", "id").alias("component_id"))
