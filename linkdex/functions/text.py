"""String expressions: splitting with the classic line-split rule, strict integers, bracketed lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+\z"


def split_keep_inner(text: Column, sep: str) -> Column:
    """Split ``text`` at every ``sep`` the way ``String.split(sep)`` does on the JVM.

    Leading and inner empty pieces stay, trailing empty pieces are removed.  An empty text
    gives one empty piece, and a text made only of separators gives no pieces.  No piece is
    trimmed.  ``\\z`` anchors the strip at the true end, so a final line terminator inside the
    text is not mistaken for the end.
    """
    quoted = re.escape(sep)
    stripped = F.regexp_replace(text, f"(?:{quoted})+\\z", "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def parse_long_strict(text: Column, what: str) -> Column:
    """Base-10 integer; leading zeros allowed.  Anything else fails the job, naming the text."""
    parsed = F.when(text.rlike(_INTEGER), text.try_cast("bigint"))
    return F.coalesce(parsed, F.raise_error(F.concat(F.lit(f"not an integer {what}: '"), text, F.lit("'"))))


def parse_bracket_longs(text: Column) -> Column:
    """Parse ``[n1, n2, ...]`` into ``array<bigint>``; ``[]`` is the empty array.

    Elements are separated by a comma and one space, as the index files are written.
    """
    inner = F.regexp_extract(text, r"^\[(.*)\]\z", 1)
    well_formed = text.rlike(r"^\[(?:[^\]]*)\]\z")
    parsed = F.when(inner == F.lit(""), F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(inner, ", ", -1), lambda s: parse_long_strict(s, "posting"))
    )
    failure = F.raise_error(F.concat(F.lit("not a bracketed list: '"), text, F.lit("'")))
    return F.when(well_formed, parsed).otherwise(failure.cast("array<bigint>"))


def format_list(values: Column, sep: str = ", ") -> Column:
    """``[v1, v2]`` text of an array, with ``null`` for null elements and ``[]`` when empty."""
    as_text = F.transform(values, lambda v: F.coalesce(v.cast("string"), F.lit("null")))
    return F.concat(F.lit("["), F.array_join(as_text, sep), F.lit("]"))


def bracket_list(values: Column) -> Column:
    """Alias of :func:`format_list` with the default comma-space separator."""
    return format_list(values, ", ")
