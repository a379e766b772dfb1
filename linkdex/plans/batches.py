"""Keyed tables maintained by arrival batches of the friendship log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkdex.session import fresh_path
from linkdex.sources.tables import read_edge_log
from linkdex.streaming import batches


def upsert_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user friend lists kept current by upserting each day of arrivals."""
    return batches.upsert_friend_lists(spark, read_edge_log(spark, data_dir), fresh_path(spark, "friend-lists"))


def incremental_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mutual-friends table kept current by recomputing only pairs each day touches."""
    return batches.incremental_mutual_friends(spark, read_edge_log(spark, data_dir), fresh_path(spark, "mutual-friends-table"))


UPSERT_FRIEND_LISTS_SQL = """
SELECT user_id, coalesce(list_sort(list(DISTINCT friend_id) FILTER (WHERE friend_id IS NOT NULL)), []::BIGINT[]) AS friends,
       CAST(coalesce(len(list(DISTINCT friend_id) FILTER (WHERE friend_id IS NOT NULL)), 0) AS BIGINT) AS n_friends,
       max(listed_at) AS last_listed_at
FROM friend_edges GROUP BY user_id
"""
