"""Streaming reports: each reads its table as a stream into a fresh state folder.

Production use points the same ``maintain_*`` functions at the folder where new Parquet
files of the log or corpus land, with a fixed state folder, and calls them on a schedule;
each call picks up where the previous one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkdex.session import fresh_path
from linkdex.streaming import friends, text
from linkdex.streaming.state import table_glob


def stream_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user friend counts maintained while the friendship log is read as a stream."""
    return friends.maintain_friend_counts(spark, table_glob(data_dir, "friend_edges"), fresh_path(spark, "stream-friend-counts"))


def stream_daily_new_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, friend edges listed for the first time, from the log read as a stream."""
    return friends.maintain_first_listings(spark, table_glob(data_dir, "friend_edges"), fresh_path(spark, "stream-first-listings"))


def stream_hourly_listings_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly listing counts per channel, dropping rows later than a two-day watermark."""
    return friends.maintain_hourly_listings(spark, table_glob(data_dir, "friend_edges"), fresh_path(spark, "stream-hourly"))


def stream_friendship_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each friendship became mutual, who listed the other first, and how long the answer took."""
    return friends.maintain_confirmations(spark, table_glob(data_dir, "friend_edges"), fresh_path(spark, "stream-confirmations"))


def stream_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus index built incrementally while lines arrive as a stream."""
    return text.maintain_inverted_index(spark, table_glob(data_dir, "corpus_lines"), fresh_path(spark, "stream-index"))


def stream_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent corpus tokens, all ties, kept current while lines stream in."""
    return text.maintain_top_tokens(spark, table_glob(data_dir, "corpus_lines"), fresh_path(spark, "stream-top-tokens"))


STREAM_DAILY_NEW_FRIENDSHIPS_SQL = """
WITH e AS (SELECT user_id, friend_id, min(listed_at) AS first_listed_at FROM friend_edges
           WHERE friend_id IS NOT NULL GROUP BY 1, 2)
SELECT CAST(timezone('UTC', e.first_listed_at) AS DATE) AS day, count(*)::BIGINT AS n_new,
       count(r.user_id)::BIGINT AS n_reciprocated
FROM e LEFT JOIN e r ON r.user_id = e.friend_id AND r.friend_id = e.user_id GROUP BY 1
"""

FRIENDSHIP_CONFIRMATIONS_SQL = """
WITH e AS (SELECT user_id, friend_id, min(listed_at) AS t FROM friend_edges WHERE friend_id <> user_id GROUP BY 1, 2)
SELECT a.user_id AS user_a, b.user_id AS user_b, CASE WHEN b.t < a.t THEN b.user_id ELSE a.user_id END AS first_by,
       greatest(a.t, b.t) AS mutual_since, abs(epoch_us(a.t) - epoch_us(b.t)) // 1000000 AS wait_s
FROM e a JOIN e b ON a.friend_id = b.user_id AND a.user_id = b.friend_id WHERE a.user_id < b.user_id
"""
