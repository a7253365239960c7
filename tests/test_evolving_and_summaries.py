"""Files that differ in their columns, block summaries and streamed positions."""

import math

import pytest
from pyspark.sql import functions as F
from blocksample.plans import blocksets
from blocksample.plans.records import records
from blocksample.plans.summaries import block_quantiles, summarize_blocks
from blocksample.sources.blockstore import read_blocks
from blocksample.sources.evolving import folder_type, read_evolving


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _evolving(spark, root):
    # Made-up rows: a column added, one widened, two in folder names, and a negative zero.
    old = spark.createDataFrame([(1, 5, -0.0), (1, 5, 0.0), (2, None, 1.5)], "id int, n int, v double")
    new = spark.createDataFrame([(3, 1 << 40, 2.0, "x"), (3, 1 << 40, 2.0, "x")], "id int, n bigint, v double, extra string")
    old.coalesce(1).write.parquet(f"{root}/day=2026-01-02/shop=007")
    new.coalesce(1).write.parquet(f"{root}/day=__HIVE_DEFAULT_PARTITION__/shop=a%3Ab+c")
    return [("2026-01-02", "007", 1, 5, "-0.0", None), ("2026-01-02", "007", 1, 5, "0.0", None),
            ("2026-01-02", "007", 2, None, "1.5", None), *[(None, "a:b+c", 3, 1 << 40, "2.0", "x")] * 2]


def _exact(df):
    return _rows(df.select(F.col("day").cast("string"), "shop", "id", "n", F.col("v").cast("string"), "extra"))


def test_evolving_files_lose_nothing(spark, tmp_path):
    want = sorted(_evolving(spark, str(tmp_path / "in")), key=repr)
    table = read_evolving(spark, str(tmp_path / "in"))
    assert dict(table.dtypes)["day"] == "date" and dict(table.dtypes)["n"] == "bigint"
    assert _exact(table) == want
    stored = blocksets.build_table_blocks(spark, str(tmp_path / "in"), str(tmp_path / "set"), ["id"], k=3)
    assert _exact(stored) == want


def test_columns_without_a_common_type_are_refused(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "in" / "a"))
    spark.range(2).select(F.col("id").cast("string").alias("id")).write.parquet(str(tmp_path / "in" / "b"))
    with pytest.raises(ValueError, match="id"):
        read_evolving(spark, str(tmp_path / "in"))
    spark.range(2).write.parquet(str(tmp_path / "twice" / "id=3"))
    with pytest.raises(ValueError, match="folder names"):
        read_evolving(spark, str(tmp_path / "twice"))
    assert [folder_type(set(v)) for v in (["1", "-20", None], ["01"], ["2026-02-30"], ["2026-02-28"], [None])] == [
        "bigint", "string", "string", "date", "string"]


def test_summaries_answer_for_any_blocks(spark, small, tmp_path):
    root = str(tmp_path / "set")
    blocksets.build_ordered_blocks(spark, small, root, 4, 1)
    summarize_blocks(spark, root)
    summarize_blocks(spark, root)  # nothing is summarized twice
    for blocks in (None, [2], [0, 3]):
        rows = read_blocks(spark, root, blocks or range(4)).where("size(features) = 28").select("features").collect()
        for r in block_quantiles(spark, root, blocks, (0.0, 0.25, 0.9, 1.0)).collect():
            values = [v[0][r.feature] for v in rows]
            values = [v for v in values if v is not None and not math.isnan(v)]
            assert r.n == len(values) and abs(r.n_distinct - len(set(values))) <= 0.05 * len(set(values))
            assert r.value in values
            assert sum(v < r.value for v in values) <= (r.q + 0.02) * r.n
            assert sum(v <= r.value for v in values) >= (r.q - 0.02) * r.n
    empty = spark.createDataFrame([], "rec_id long, features array<double>, block_id int")
    from blocksample.operators.sketches import sketch_blocks, sketched_quantiles
    assert [(r.n, r.n_distinct, r.value) for r in sketched_quantiles(sketch_blocks(empty, 2), 2, [0.5]).collect()] == [
        (0, 0, None)] * 2
