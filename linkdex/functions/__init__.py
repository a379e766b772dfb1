"""Column expressions shared by the operators; all are built from Spark built-ins."""

from linkdex.functions.dates import completed_years, parse_mdy_date
from linkdex.functions.text import (
    bracket_list,
    format_list,
    parse_bracket_longs,
    parse_long_strict,
    split_keep_inner,
)

__all__ = [
    "bracket_list",
    "completed_years",
    "format_list",
    "parse_bracket_longs",
    "parse_long_strict",
    "parse_mdy_date",
    "split_keep_inner",
]
