"""Parquet tables: the friendship log and the line tables that hold exported text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per "user lists friend" event; friend_id null means the user listed nobody.
EDGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("friend_id", T.LongType(), True),
        T.StructField("listed_at", T.TimestampType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
        T.StructField("channel", T.StringType(), True),
    ]
)

# One row per line of a text file: relative file path, 1-based line number, line text.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_edge_log(spark: SparkSession, data_dir: str, name: str = "friend_edges") -> DataFrame:
    """The friendship log, with its schema declared rather than inferred."""
    return spark.read.schema(EDGE_LOG_SCHEMA).parquet(_table_path(data_dir, name))


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A line table such as ``adjacency_lines``: ``src, line_no, line``."""
    return spark.read.schema(LINES_SCHEMA).parquet(_table_path(data_dir, name))
