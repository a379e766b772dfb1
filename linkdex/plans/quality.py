"""Quality reports: quarantine tables of flagged lines, duplicates, lateness, a clean log.

Reports that must be stored (the two issue reports and the clean log) are written as
Parquet tables in a fresh folder under the session's shared folder and returned read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkdex.operators import quality as q
from linkdex.session import fresh_path
from linkdex.sources.tables import read_edge_log, read_line_table


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def adjacency_line_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of malformed or suspicious friend-list export lines."""
    issues = q.adjacency_line_issues(read_line_table(spark, data_dir, "adjacency_lines"))
    return write_table(spark, issues, fresh_path(spark, "adjacency-quarantine"))


def profile_line_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of profile lines with unusable dates or overridden by a later line."""
    issues = q.profile_line_issues(read_line_table(spark, data_dir, "profile_lines"))
    return write_table(spark, issues, fresh_path(spark, "profile-quarantine"))


def duplicate_profile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with several profile lines and the line that wins."""
    return q.duplicate_profile_ids(read_line_table(spark, data_dir, "profile_lines"))


def repeated_edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendship-log rows delivered more than once, with their number of copies."""
    return q.repeated_rows(read_edge_log(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing day: rows, rows more than a day late, and the worst delay."""
    return q.late_arrivals(read_edge_log(spark, data_dir))


def edge_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A clean copy of the friendship log with exact repeats removed, written as a table."""
    clean = q.dedup_log(read_edge_log(spark, data_dir))
    return write_table(spark, clean, fresh_path(spark, "friend-edges-clean"))


REPEATED_EDGE_ROWS_SQL = """
SELECT user_id, friend_id, listed_at, ingested_at, channel, count(*)::BIGINT AS n_copies
FROM friend_edges GROUP BY ALL HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', listed_at) AS DATE) AS day, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(listed_at) > 86400000000)::BIGINT AS n_late,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(listed_at)) / 1000000) AS BIGINT) AS max_delay_s
FROM friend_edges GROUP BY 1
"""

EDGE_LOG_DEDUP_SQL = "SELECT DISTINCT user_id, friend_id, listed_at, ingested_at, channel FROM friend_edges"

_PROFILE_FIELDS = """
SELECT src, line_no, len(string_split(line, ',')) AS n, TRY_CAST(string_split(line, ',')[1] AS BIGINT) AS user_id,
       CASE WHEN len(string_split(line, ',')) >= 10
             AND regexp_full_match(string_split(line, ',')[10], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(string_split(line, ',')[10], '%m/%d/%Y') AS DATE) END AS dob
FROM profile_lines
"""

DUPLICATE_PROFILE_IDS_SQL = f"""
WITH p AS ({_PROFILE_FIELDS}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src DESC, line_no DESC) AS rn,
             count(*) OVER (PARTITION BY user_id) AS n_lines,
             count(DISTINCT dob) OVER (PARTITION BY user_id) AS n_dobs
      FROM p WHERE user_id IS NOT NULL)
SELECT user_id, n_lines::BIGINT AS n_lines, src AS win_src, line_no AS win_line_no, dob, n_dobs::BIGINT AS n_dobs
FROM r WHERE rn = 1 AND n_lines >= 2
"""

PROFILE_LINE_ISSUES_SQL = f"""
WITH p AS ({_PROFILE_FIELDS}),
l AS (SELECT *, max(struct_pack(s := src, l := line_no)) OVER (PARTITION BY user_id) AS last FROM p)
SELECT src, line_no, 'short' AS issue FROM l WHERE n < 10
UNION ALL SELECT src, line_no, 'extra_fields' FROM l WHERE n > 10
UNION ALL SELECT src, line_no, 'bad_date' FROM l WHERE n >= 10 AND dob IS NULL
UNION ALL SELECT src, line_no, 'superseded' FROM l
  WHERE user_id IS NOT NULL AND struct_pack(s := src, l := line_no) < last
"""
