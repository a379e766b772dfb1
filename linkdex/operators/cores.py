"""Friend cores: how tightly knit a circle each user belongs to.

Every user starts with the number of their mutual friendships.  In each step it becomes the largest
number k such that k friends have at least k themselves.  The numbers only fall, and when none does
any more they are exactly the cores.  Friends' numbers are counted by value first, so a user with
millions of friends sends on only as many rows as there are different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkdex.operators.graph import edge_set, linked_pairs
from linkdex.session import dealt, stored

#: Steps between two written tables.
STEPS_PER_JOB = 4


def friend_cores(log: DataFrame) -> DataFrame:
    """``user_id, core`` for every id of the log (user or non-null friend).

    ``core`` is the largest k for which the user is in a set of users who all have at least k mutual
    friendships within the set; without friendships it is 0.
    """
    pairs = linked_pairs(edge_set(log)).where("reciprocal")
    friends = stored(pairs.select(F.expr("inline(array(struct(user_a AS user_id, user_b AS friend), struct(user_b AS user_id, user_a AS friend)))")), "core-friendships")
    by_friend = dealt(friends, "friend")
    cores = stored(friends.groupBy("user_id").agg(F.count("*").alias("core")), "cores")
    at_least = F.sum("n").over(Window.partitionBy("user_id").orderBy(F.desc("core")))
    total, before = cores.agg(F.sum("core")).first()[0], None
    while total != before:
        for _ in range(STEPS_PER_JOB):
            theirs = by_friend.join(cores.withColumnRenamed("user_id", "friend").hint("merge"), "friend").select("user_id", "core")
            counts = theirs.repartition("user_id").groupBy("user_id", "core").agg(F.count("*").alias("n"))
            cores = counts.select("user_id", F.least("core", at_least).alias("core")).groupBy("user_id").agg(F.max("core").alias("core"))
        cores = stored(cores, "cores")
        total, before = cores.agg(F.sum("core")).first()[0], total
    by_friend.unpersist()
    ids = log.select(F.explode(F.array("user_id", "friend_id")).alias("user_id")).where("user_id IS NOT NULL").distinct()
    return ids.join(cores, "user_id", "left").select("user_id", F.coalesce("core", F.lit(0)).alias("core"))
