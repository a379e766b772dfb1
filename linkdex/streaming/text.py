"""Streaming token index and most frequent tokens over corpus lines.

The index stream stores, per micro-batch, the occurrence counts per ``(token, line_no)``
of the lines in that batch (lines are never repeated: the file source checkpoint records
which files were read).  The index view sums them and builds the posting lists exactly like
the batch index.  Top tokens keep a running count per token in streaming aggregation state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkdex.operators.text import argmax_with_ties, gather_postings, tokenize_lines
from linkdex.sources.tables import LINES_SCHEMA
from linkdex.streaming.state import read_batches, run_available, stream_source, write_batch

PER_LINE = T.StructType(
    [T.StructField("token", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("n", T.LongType())]
)
COUNTS = T.StructType([T.StructField("token", T.StringType()), T.StructField("n", T.LongType())])


def maintain_inverted_index(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Index the corpus line files available at ``source``; return ``token, postings``."""
    lines = stream_source(spark, source, LINES_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        per_line = tokenize_lines(batch).groupBy("token", "line_no").agg(F.count(F.lit(1)).alias("n"))
        write_batch(per_line, f"{state}/occurrences", batch_id)

    run_available(lines, on_batch, f"{state}/checkpoint")
    return inverted_index_view(spark, state)


def inverted_index_view(spark: SparkSession, state: str) -> DataFrame:
    """Posting lists from the stored occurrence counts, sorted by decimal text."""
    stored = read_batches(spark, f"{state}/occurrences", PER_LINE)
    per_line = stored.groupBy("token", "line_no").agg(F.sum("n").alias("_n"))
    return gather_postings(per_line)


def maintain_top_tokens(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Keep a running count per token while lines stream in; return the tied top tokens."""
    counts = tokenize_lines(stream_source(spark, source, LINES_SCHEMA)).groupBy("token").agg(F.count(F.lit(1)).alias("n"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{state}/counts", batch_id)

    run_available(counts, on_batch, f"{state}/checkpoint", mode="update")
    stored = read_batches(spark, f"{state}/counts", COUNTS)
    latest = stored.groupBy("token").agg(F.max(F.struct("batch", "n")).alias("_l")).select("token", F.col("_l.n").alias("n"))
    return argmax_with_ties(latest, "token", "n").select("tokens", "max_count")
