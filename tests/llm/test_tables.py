from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkdex.llm.tables import HOT_PARTS, spread_join


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_join_with_a_hot_key_equals_a_plain_one(spark, how):
    rows = spark.range(3000).select("id", F.expr("CASE WHEN id % 3 = 0 THEN -1 ELSE id % 700 END").alias("key"), F.lit("x").alias("y"))
    table = rows.where("key % 2 != 0 OR key = 4").groupBy("key").agg(F.count("*").alias("copies"), F.max("id").alias("last"))
    got = spread_join(rows, table, ["key"], "copies", how)
    plain = rows.join(table.drop("copies"), "key", how)
    assert got.columns == plain.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect()))
    assert spread_join(rows, table.limit(0), ["key"], "copies", how).count() == 0
    assert table.where(table.copies > HOT_PARTS).count() == 1
