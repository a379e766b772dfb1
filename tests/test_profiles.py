import datetime as dt

import pytest

from linkdex.operators import graph as g
from linkdex.sources.text import parse_profiles
from tests.conftest import BIRTHS, adjacency_pairs, edge_log, line_table, profile_line

AS_OF = dt.date(2021, 2, 28)


def _profiles(spark, births=BIRTHS):
    return parse_profiles(line_table(spark, [profile_line(u, b) for u, b in births.items()]))


def _edges(spark):
    return g.edge_set(edge_log(spark, adjacency_pairs()))


def test_last_profile_line_wins_even_when_unreadable(spark):
    lines = [profile_line(1, dt.date(1990, 1, 1)), profile_line(2, dt.date(1991, 1, 1)), "1,x,x,x,x,x,x,x,x,2/30/1991",
             "2,x,x,x,x,x,x,x,x,3/4/96,extra"]
    got = {r.user_id: r.dob for r in parse_profiles(line_table(spark, lines)).collect()}
    assert got == {1: None, 2: None}
    later_file = line_table(spark, [profile_line(1, dt.date(1980, 5, 5))], src="g.txt")
    both = line_table(spark, lines).unionByName(later_file)
    assert {r.user_id: r.dob for r in parse_profiles(both).collect()}[1] == dt.date(1980, 5, 5)


def test_short_profile_line_fails(spark):
    with pytest.raises(Exception, match="fewer than 10 fields"):
        parse_profiles(line_table(spark, ["1,x,x,1/1/1990"])).collect()
