"""Data-quality operators: line issue reports, duplicate detection and arrival lateness.

Issue reports return one row per ``(src, line_no, issue)`` so they can be appended to a
quarantine table and joined back to the raw lines.  "Earlier" and "later" always mean the
order of ``src`` (binary string order) then ``line_no``.  Comparisons against the first or
last copy of a key use a grouped minimum/maximum joined back, never a window over the key,
so a key repeated on a huge number of lines does not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkdex.functions.dates import parse_mdy_date

_DAY_MICROS = 86_400_000_000


def _pos() -> Column:
    """A line's place in file order: ``src`` (binary order), then ``line_no``."""
    return F.struct("src", "line_no")


def _issues(flagged: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot boolean issue columns into ``src, line_no, issue`` rows where true."""
    tags = F.array(*[F.when(F.col(n), F.lit(n)) for n in names])
    return flagged.select("src", "line_no", F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("issue"))


def _later_than_first(df: DataFrame, key: str, eligible: Column, flag: str) -> DataFrame:
    """Add ``flag``: some earlier row with the same ``key`` satisfies ``eligible``."""
    first = (
        df.where(eligible & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(_pos()).alias("_first"))
    )
    joined = df.join(first, key, "left")
    return joined.withColumn(flag, F.coalesce(_pos() > F.col("_first"), F.lit(False))).drop("_first")


def adjacency_line_issues(lines: DataFrame) -> DataFrame:
    """Issues of friend-list export lines: blank, no_friends, trailing_commas, extra_field,
    leading_zero, self_loop, repeated_line and split_list."""
    fields = F.split("line", "\t", -1)
    base = lines.select("src", "line_no", "line", fields.alias("_f"))
    friend_text = F.coalesce(F.get(F.col("_f"), 1), F.lit(""))
    entries = F.filter(F.split(friend_text, ",", -1), lambda s: s != "")
    uid = F.get(F.col("_f"), 0).try_cast("bigint")
    staged = base.select(
        "src",
        "line_no",
        "line",
        uid.alias("_uid"),
        F.get(F.col("_f"), 0).alias("_f0"),
        (F.col("line") == "").alias("blank"),
        F.size(F.col("_f")).alias("_nf"),
        friend_text.alias("_ft"),
        entries.alias("_entries"),
    )
    has_entry = F.size("_entries") > 0
    zero_led = F.col("_f0").rlike(r"^0[0-9]") | F.exists("_entries", lambda s: s.rlike(r"^0[0-9]"))
    flagged = staged.select(
        "src",
        "line_no",
        "line",
        "_uid",
        "blank",
        (~F.col("blank") & ((F.col("_nf") < 2) | ~has_entry)).alias("no_friends"),
        (F.col("_ft").endswith(",") & has_entry).alias("trailing_commas"),
        (F.col("_nf") >= 3).alias("extra_field"),
        (~F.col("blank") & zero_led).alias("leading_zero"),
        F.coalesce(
            F.exists("_entries", lambda s: s.try_cast("bigint") == F.col("_uid")), F.lit(False)
        ).alias("self_loop"),
        has_entry.alias("_has_friends"),
    )
    first_copy = flagged.where(~F.col("blank")).groupBy("line").agg(F.min(_pos()).alias("_first"))
    flagged = flagged.join(first_copy, "line", "left").withColumn(
        "repeated_line", F.coalesce(~F.col("blank") & (_pos() > F.col("_first")), F.lit(False))
    ).drop("_first")
    flagged = _later_than_first(flagged, "_uid", F.col("_has_friends") & ~F.col("repeated_line"), "split_list")
    names = ["blank", "no_friends", "trailing_commas", "extra_field", "leading_zero", "self_loop", "repeated_line", "split_list"]
    return _issues(flagged, names)


def profile_split(lines: DataFrame) -> DataFrame:
    """Profile lines split at every comma without failing: ``src, line_no, _n, user_id, dob``."""
    fields = F.split("line", ",", -1)
    return lines.select(
        "src",
        "line_no",
        F.size(fields).alias("_n"),
        F.get(fields, 0).try_cast("bigint").alias("user_id"),
        F.when(F.size(fields) >= 10, parse_mdy_date(F.get(fields, 9))).alias("dob"),
    )


def profile_line_issues(lines: DataFrame) -> DataFrame:
    """Issues of profile lines: short, extra_fields, bad_date and superseded."""
    split = profile_split(lines)
    last = split.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max(_pos()).alias("_last"))
    flagged = split.join(last, "user_id", "left").select(
        "src",
        "line_no",
        (F.col("_n") < 10).alias("short"),
        (F.col("_n") > 10).alias("extra_fields"),
        ((F.col("_n") >= 10) & F.col("dob").isNull()).alias("bad_date"),
        F.coalesce(_pos() < F.col("_last"), F.lit(False)).alias("superseded"),
    )
    return _issues(flagged, ["short", "extra_fields", "bad_date", "superseded"])


def duplicate_profile_ids(lines: DataFrame) -> DataFrame:
    """Ids on two or more profile lines, the winning (last) line, its date and distinct dates."""
    split = profile_split(lines).where(F.col("user_id").isNotNull())
    grouped = split.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.struct("src", "line_no", "dob")).alias("_w"),
        F.size(F.collect_set("dob")).cast("bigint").alias("n_dobs"),
    )
    return grouped.where(F.col("n_lines") >= 2).select(
        "user_id",
        "n_lines",
        F.col("_w.src").alias("win_src"),
        F.col("_w.line_no").alias("win_line_no"),
        F.col("_w.dob").alias("dob"),
        "n_dobs",
    )


LOG_COLUMNS = ["user_id", "friend_id", "listed_at", "ingested_at", "channel"]


def repeated_rows(log: DataFrame) -> DataFrame:
    """Groups of log rows equal in every column (null equals null), with their size."""
    grouped = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return grouped.where(F.col("n_copies") >= 2)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def late_arrivals(log: DataFrame) -> DataFrame:
    """Per UTC listing day: rows, rows more than 24 hours late, and the worst delay in seconds."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("listed_at")
    staged = log.select(utc_day(F.col("listed_at")).alias("day"), delay.alias("_d"))
    return staged.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_d") > _DAY_MICROS, 1)).alias("n_late"),
        F.floor(F.max("_d") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


def dedup_log(log: DataFrame) -> DataFrame:
    """Each distinct log row once, in order of arrival, whatever order its files are read in.

    Rows that arrived at the same moment keep the order in which their first copies were read.
    """
    positioned = log.select(*LOG_COLUMNS, F.monotonically_increasing_id().alias("_pos"))
    first = positioned.groupBy(*LOG_COLUMNS).agg(F.min("_pos").alias("_pos"))
    return first.orderBy("ingested_at", "_pos").select(*LOG_COLUMNS)
