"""Text inputs: numbered lines from text files, and parsers for the three exported layouts.

Every parser takes a DataFrame of ``src, line_no, line`` (a line table, or the output of
:func:`read_numbered_lines`) so the same code serves Parquet-held exports and raw text files.

Layouts:

* adjacency -- ``user<TAB>f1,f2,...``; a third tab field is ignored.
* profiles  -- ``id,first,last,street,city,state,zip,country,email,M/d/yyyy``, no header or quoting.
* index     -- ``token<TAB>[n1, n2, ...]``; the token is everything before the last tab.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkdex.functions.dates import parse_mdy_date
from linkdex.functions.text import parse_bracket_longs, parse_long_strict, split_keep_inner

ADJACENCY_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("friends", T.ArrayType(T.LongType(), True), True),
    ]
)


def read_numbered_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read text files as ``src, line_no, line`` with 1-based line numbers per file.

    Lines are numbered within each input split in scan order, then shifted by the number of
    lines in the earlier splits of the same file.  Only the small per-split table (one row
    per split) is aggregated and windowed; the lines themselves are never shuffled for
    numbering.  Blank lines count.  A line ends at ``line_sep``; without one, at a line feed, a
    carriage return or both.
    """
    raw = spark.read.text(path, lineSep=line_sep).select(
        F.col("_metadata.file_path").alias("src"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("src", "block").agg(F.min("rid").alias("first_rid"), F.count("*").alias("n"))
    earlier = Window.partitionBy("src").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "src", "block", "first_rid", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    return raw.join(blocks, ["src", "block"]).select(
        "src", (F.col("offset") + F.col("rid") - F.col("first_rid") + 1).alias("line_no"), "line"
    )


def parse_adjacency(lines: DataFrame, skip_empty: bool = False) -> DataFrame:
    """Friend-list lines to ``src, line_no, user_id, friends``.

    A line with fewer than two tab fields is dropped.  Trailing empty entries of the friend
    field are ignored, so ``7<TAB>,,`` gives an empty array.  Ids are base-10 integers with
    optional leading zeros; any other id fails the job, an empty inner entry too unless
    ``skip_empty`` is set.  ``friends`` keeps order and repeats.
    """
    fields = split_keep_inner(F.col("line"), "\t")
    staged = lines.select("src", "line_no", fields.alias("fields"))
    kept = F.size("fields") >= 2
    friend_text = F.get(F.col("fields"), 1)
    entries = F.when(friend_text == F.lit(""), F.array().cast("array<string>")).otherwise(
        split_keep_inner(friend_text, ",")
    )
    if skip_empty:
        entries = F.filter(entries, lambda s: s != "")
    # Parsing is guarded by the keep test itself, so a dropped line can never raise, whatever
    # order the optimizer gives the filters.
    parsed = staged.select(
        "src",
        "line_no",
        kept.alias("_kept"),
        F.when(kept, parse_long_strict(F.get(F.col("fields"), 0), "user id")).alias("user_id"),
        F.when(kept, F.transform(entries, lambda s: parse_long_strict(s, "friend id"))).alias("friends"),
    )
    return parsed.where("_kept").drop("_kept")


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile lines split at every comma: ``src, line_no, fields, user_id, dob``.

    A line with fewer than ten fields fails the job.  Field 0 is the id and field 9 the birth
    date; a date that is not a real ``M/d/yyyy`` calendar date is null.
    """
    split = lines.select("src", "line_no", F.split("line", ",", -1).alias("fields"))
    checked = F.when(
        F.size("fields") >= 10, F.col("fields")
    ).otherwise(
        F.raise_error(F.concat(F.lit("profile line has fewer than 10 fields: "), F.col("src"), F.lit(":"),
                               F.col("line_no").cast("string")))
    )
    split = split.select("src", "line_no", checked.alias("fields"))
    return split.select(
        "src",
        "line_no",
        "fields",
        parse_long_strict(F.get(F.col("fields"), 0), "profile id").alias("user_id"),
        parse_mdy_date(F.get(F.col("fields"), 9)).alias("dob"),
    )


def parse_profiles(lines: DataFrame) -> DataFrame:
    """One row per user id with its birth date; the line that sorts last by ``src`` then
    ``line_no`` wins, even when its date is unreadable (null)."""
    parsed = profile_fields(lines)
    winner = F.max(F.struct("src", "line_no", "dob"))
    return parsed.groupBy("user_id").agg(winner.alias("w")).select("user_id", F.col("w.dob").alias("dob"))


def parse_index(lines: DataFrame) -> DataFrame:
    """Saved index lines to ``src, line_no, token, postings``.

    The line splits at its last tab; the token (possibly empty, spaced or tabbed) is kept as
    written, and postings keep their written order and repeats.  Lines without a tab are
    dropped.  A list that is not ``[n1, n2, ...]`` fails the job.
    """
    pattern = r"(?s)^(.*)\t([^\t]*)\z"
    has_tab = F.col("line").contains("\t")
    parsed = lines.select(
        "src",
        "line_no",
        has_tab.alias("_kept"),
        F.regexp_extract("line", pattern, 1).alias("token"),
        F.when(has_tab, parse_bracket_longs(F.regexp_extract("line", pattern, 2))).alias("postings"),
    )
    return parsed.where("_kept").drop("_kept")


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Friend-list text files to typed rows; see :func:`parse_adjacency`."""
    return parse_adjacency(read_numbered_lines(spark, path))


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profile text files (a file or a folder of files) to ``user_id, dob``."""
    return parse_profiles(read_numbered_lines(spark, path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Saved index text files to ``src, line_no, token, postings``."""
    return parse_index(read_numbered_lines(spark, path))
