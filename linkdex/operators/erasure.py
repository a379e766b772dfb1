"""Removing people from the friendship log, profile lines and friend-list lines.

Ids in text compare as numbers, so leading zeros don't matter; everything that is not an erased id
stays as it was, character for character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _number(text: Column) -> Column:
    """The id that ``text`` spells, or null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def _without(df: DataFrame, erased: DataFrame, column: str) -> DataFrame:
    return df.join(erased.select(F.col("id").alias(column)), column, "left_anti")


def erase_from_log(log: DataFrame, erased: DataFrame) -> DataFrame:
    """The rows of ``log`` in which neither user is one of ``erased`` (``id``)."""
    return _without(_without(log, erased, "user_id"), erased, "friend_id").select(*log.columns)


def erase_from_profiles(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """The profile lines of everyone else."""
    owner = _number(F.substring_index("line", ",", 1))
    return _without(lines.withColumn("_owner", owner), erased, "_owner").select(*lines.columns)


def _listed(lines: DataFrame) -> DataFrame:
    """``src, line_no, id``: the ids in the friend field of each line."""
    entries = F.split(F.get(F.split("line", "\t", -1), 1), ",", -1)
    return lines.select("src", "line_no", F.explode(entries).alias("entry")).select("src", "line_no", _number(F.col("entry")).alias("id"))


def erase_from_friend_lists(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """The friend-list lines of everyone else, without the erased ids among the friends.

    Only the erased ids found on a line travel back to it, so lines are never put together anew.
    """
    found = _listed(lines).join(erased, "id", "left_semi").groupBy("src", "line_no").agg(F.collect_set("id").alias("_gone"))
    fields = F.split("line", "\t", 3)
    kept = F.filter(F.split(fields[1], ",", -1), lambda e: ~F.coalesce(F.array_contains("_gone", _number(e)), F.lit(False)))
    cleaned = F.array_join(F.concat(F.array(fields[0], F.array_join(kept, ",")), F.slice(fields, 3, 1)), "\t")
    own = _without(lines.withColumn("_owner", _number(F.substring_index("line", "\t", 1))), erased, "_owner")
    joined = own.join(found, ["src", "line_no"], "left")
    return joined.select("src", "line_no", F.when(F.col("_gone").isNull(), F.col("line")).otherwise(cleaned).alias("line"))


def ids_left(log: DataFrame, profiles: DataFrame, friend_lists: DataFrame, erased: DataFrame) -> DataFrame:
    """The erased ids that the three tables still hold; none after a complete erasure.

    The tables are checked against the few erased ids where they are, so that the many rows of a
    well-known user never come together.
    """
    seen = log.select(F.explode(F.array("user_id", "friend_id")).alias("id"))
    seen = seen.unionByName(profiles.select(_number(F.substring_index("line", ",", 1)).alias("id")))
    seen = seen.unionByName(friend_lists.select(_number(F.substring_index("line", "\t", 1)).alias("id")))
    return seen.unionByName(_listed(friend_lists).select("id")).join(erased, "id", "left_semi").distinct()
