"""Date expressions: strict month/day/year parsing and completed years of age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digit month and day, four digit year, nothing else around it.
_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_mdy_date(text: Column) -> Column:
    """``M/d/yyyy`` text to a date; anything that is not a real calendar date gives null."""
    return F.when(text.rlike(_MDY), F.try_to_date(text, "M/d/yyyy"))


def completed_years(born: Column, as_of: str | dt.date | Column) -> Column:
    """Whole calendar years from ``born`` to ``as_of`` with month and day compared.

    A 29 February birthday is reached on 1 March in common years, and a birth date after
    ``as_of`` gives a negative count truncated toward zero.
    """
    if isinstance(as_of, Column):
        end = as_of
    else:
        end = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    return F.timestamp_diff("YEAR", born, end).cast("bigint")
