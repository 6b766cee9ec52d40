"""Balanced joins for keys that hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from paylens.operators.joins import join_to_unique, most_frequent


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # one key holds a third of the rows; one row has no key
    left = spark.createDataFrame(
        [("hot" if i % 3 == 0 else f"k{i % 50}", f"f{i % 7}", i) for i in range(3000)] + [(None, "f0", -1)],
        "key string, src_file string, src_line long")
    right = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(50)], "key string, value string")
    hot = most_frequent(left, "key", top=4)
    assert "hot" in [r.key for r in hot.collect()]
    salted = join_to_unique(left, right, "key", hot, ["src_file", "src_line"], salts=8)
    plain = left.join(right, "key", "inner")
    assert sorted(map(tuple, salted.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))


def test_hot_rows_spread_over_salts(spark):
    left = spark.createDataFrame([("hot", "f", i) for i in range(2000)], "key string, src_file string, src_line long")
    salts = left.select(F.pmod(F.xxhash64("src_file", "src_line"), F.lit(8)).alias("s")).distinct().count()
    assert salts == 8
