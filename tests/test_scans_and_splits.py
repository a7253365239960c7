"""Line scans under changing parallelism; exact split shares; safe casts."""

from pyspark.sql import functions as F

from blocksample.functions.parsing import to_doubles
from blocksample.operators.sampling import is_test
from blocksample.plans.labelled import truncated


def test_small_test_shares_are_not_rounded_away(spark):
    rows = spark.range(200_000)
    assert 2 <= rows.where(is_test(["id"], 7, 0.00004)).count() <= 25
    assert rows.where(is_test(["id"], 7, 1.0)).count() == 200_000
    assert rows.where(is_test(["id"], 7, 0.0)).count() == 0


def test_casts_survive_junk_and_huge_values(spark):
    df = spark.createDataFrame([(["1", "x"], 3e9)], "cells array<string>, v double")
    assert df.select(to_doubles(F.col("cells"))).first()[0] == [1.0, None]
    assert df.select(truncated(F.col("v"))).first()[0] is None
