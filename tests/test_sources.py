import os

import pytest

from linkdex.sources.text import parse_adjacency, read_numbered_lines
from tests.conftest import line_table


def test_numbered_lines_across_splits(spark, scratch):
    lines_a = [f"line {i}" if i % 17 else "" for i in range(1, 3001)]
    lines_b = [f"b{i}" for i in range(1, 51)]
    for name, lines in (("a.txt", lines_a), ("b.txt", lines_b)):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_numbered_lines(spark, scratch)
        assert df.rdd.getNumPartitions() > 3
        got = {(os.path.basename(r.src), r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {("a.txt", i + 1): s for i, s in enumerate(lines_a)}
    expected.update({("b.txt", i + 1): s for i, s in enumerate(lines_b)})
    assert got == expected


def test_adjacency_dirty_lines(spark):
    lines = ["7", "7\t", "7\t,,", "", "0042\t5,06,7,\tsynced", "8\t1,2,,", "9\t9,3"]
    got = [(r.line_no, r.user_id, r.friends) for r in parse_adjacency(line_table(spark, lines)).orderBy("line_no").collect()]
    assert got == [(3, 7, []), (5, 42, [5, 6, 7]), (6, 8, [1, 2]), (7, 9, [9, 3])]


def test_adjacency_rejects_non_integer_ids(spark):
    with pytest.raises(Exception, match="not an integer"):
        parse_adjacency(line_table(spark, ["1\t2,x3"])).collect()
