import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkdex.functions import completed_years, format_list, parse_bracket_longs, parse_mdy_date, split_keep_inner


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, pieces",
    [
        ("a,b,a", ["a", "b", "a"]),
        ("b,,c,,", ["b", "", "c"]),
        (",,,", []),
        ("", [""]),
        (",", []),
        ("b, a,A", ["b", " a", "A"]),
        (",a", ["", "a"]),
        ("a,, ", ["a", "", " "]),
    ],
)
def test_split_keeps_leading_and_inner_empties(spark, text, pieces):
    assert _one(spark, split_keep_inner(F.col("s"), ","), text) == pieces


@pytest.mark.parametrize(
    "text, date",
    [
        ("2/3/1996", dt.date(1996, 2, 3)),
        ("02/03/1996", dt.date(1996, 2, 3)),
        ("2/29/2000", dt.date(2000, 2, 29)),
        ("2/30/1991", None),
        ("13/4/1980", None),
        ("3/4/96", None),
        ("", None),
        ("012/3/1999", None),
        (" 2/3/1996", None),
    ],
)
def test_dates_are_strict(spark, text, date):
    assert _one(spark, parse_mdy_date(F.col("s")), text) == date


@pytest.mark.parametrize(
    "born, as_of, years",
    [
        (dt.date(2000, 2, 29), dt.date(2021, 2, 28), 20),
        (dt.date(2000, 2, 29), dt.date(2021, 3, 1), 21),
        (dt.date(2030, 3, 1), dt.date(2026, 7, 1), -3),
        (dt.date(1995, 12, 31), dt.date(2021, 2, 28), 25),
    ],
)
def test_completed_years(spark, born, as_of, years):
    assert _one(spark, completed_years(F.col("d"), as_of), born, "d date") == years


def test_bracket_lists_round_trip(spark):
    assert _one(spark, parse_bracket_longs(F.col("s")), "[1, 10, 2]") == [1, 10, 2]
    assert _one(spark, parse_bracket_longs(F.col("s")), "[]") == []
    df = spark.createDataFrame([([1, None, 3],)], "a array<bigint>")
    assert df.select(format_list(F.col("a")).alias("t")).first()["t"] == "[1, null, 3]"


def test_malformed_bracket_list_fails(spark):
    with pytest.raises(Exception, match="not a bracketed list"):
        _one(spark, parse_bracket_longs(F.col("s")), "[1, 2")
