"""Block properties: a partition of the rows, uniform, independent of layout."""

from pyspark.sql import functions as F

from blocksample.functions.stats import chi2_sf
from blocksample.operators.blocks import (BLOCK_ID, assign_blocks, block_size_uniformity,
                                          block_summary)
from blocksample.operators.identity import with_occurrence


def _lines(spark):
    # Ten files part-00000..part-00009 with five lines b<file>-r<line> each
    # (line index 0..4 in the text, line number 1..5).
    rows = [(f"part-{f:05d}", r + 1, f"b{f}-r{r}") for f in range(10) for r in range(5)]
    return spark.createDataFrame(rows, "src_file string, line_no long, value string")


def test_known_block_sizes_for_line_keys(spark):
    df = assign_blocks(_lines(spark), 10, 42, ["value"], unique_key=True)
    sizes = {r[BLOCK_ID]: r["n"] for r in df.groupBy(BLOCK_ID).agg(F.count("*").alias("n")).collect()}
    assert [sizes.get(b, 0) for b in range(10)] == [3, 9, 4, 3, 7, 3, 4, 6, 5, 6]


def test_output_equals_input_as_multiset(spark):
    df = _lines(spark)
    for k in (1, 2, 50):
        out = assign_blocks(df, k, 7, ["src_file", "line_no"], unique_key=True)
        assert sorted(out.drop(BLOCK_ID).collect()) == sorted(df.collect())
        ids = {r[0] for r in out.select(BLOCK_ID).collect()}
        assert ids <= set(range(k))
        summary = block_summary(out.withColumn("batch_id", F.lit(0)), k).collect()
        assert len(summary) == k and sum(r["n_rows"] for r in summary) == 50


def test_identical_rows_spread_over_blocks(spark):
    df = spark.createDataFrame([(1, "same line")] * 1000, "rec long, value string")
    out = assign_blocks(df, 4, 42, ["rec"], copies_share_key=True)
    counts = out.groupBy(BLOCK_ID).count().collect()
    assert len(counts) == 4 and sum(r["count"] for r in counts) == 1000
    assert min(r["count"] for r in counts) > 150


def test_assignment_ignores_partitioning_and_changes_with_seed(spark, small):
    df = spark.read.parquet(f"{small}/collision_records.parquet").select("rec_id", "label")
    a = assign_blocks(df, 10, 42, ["rec_id"])
    b = assign_blocks(df.repartition(7).sortWithinPartitions(F.rand(3)), 10, 42, ["rec_id"])
    c = assign_blocks(df, 10, 43, ["rec_id"])
    key = ["rec_id", "label", BLOCK_ID]
    assert sorted(a.select(*key).collect(), key=repr) == sorted(b.select(*key).collect(), key=repr)
    same = a.select("rec_id", F.col(BLOCK_ID).alias("x")).dropDuplicates(["rec_id"]).join(
        c.select("rec_id", F.col(BLOCK_ID).alias("y")).dropDuplicates(["rec_id"]), "rec_id")
    share_equal = same.where("x = y").count() / same.count()
    assert 0.03 < share_equal < 0.2


def test_copies_are_numbered(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, "b")], "k long, v string")
    got = sorted((r["k"], r["_occ"]) for r in with_occurrence(df, ["k"]).collect())
    assert got == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_hot_group_of_copies_is_split_into_chunks(spark):
    df = spark.range(0, 2500).select(F.lit(9).alias("k"), F.lit("x").alias("v"))
    out = with_occurrence(df, ["k"], chunk=100)
    occ = sorted(r["_occ"] for r in out.collect())
    assert occ == list(range(1, 2501))


def test_distinct_rows_of_one_key_numbered_in_content_order(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b")], "k long, v string")
    got = sorted((r["v"], r["_occ"]) for r in with_occurrence(df, ["k"], copies_share_key=False).collect())
    assert got == [("a", 1), ("b", 2), ("b", 3)]


def test_block_sizes_pass_chi_square(spark, medium):
    df = spark.read.parquet(f"{medium}/collision_records.parquet").select("rec_id", "batch_file")
    out = assign_blocks(df, 10, 42, ["rec_id"]).withColumn("batch_id", F.lit(0))
    whole = [r for r in block_size_uniformity(out, 10).collect() if r["batch_id"] is None][0]
    assert whole["dof"] == 9 and whole["p_value"] > 0.001


def test_chi2_tail_matches_known_values():
    assert abs(chi2_sf(3.841458820694124, 1) - 0.05) < 1e-9
    assert abs(chi2_sf(16.918977604620448, 9) - 0.05) < 1e-9
    assert abs(chi2_sf(0.0, 4) - 1.0) < 1e-12
    assert chi2_sf(200.0, 9) < 1e-30


def test_union_of_batches_keeps_duplicates_and_tags_order(spark):
    from blocksample.operators.batches import union_batches
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,), (2,)], "x int")
    got = sorted(tuple(r) for r in union_batches([a, b]).collect())
    assert got == [(1, 0), (1, 0), (1, 1), (2, 1)]


def test_hot_key_with_many_contents_is_numbered_like_small_keys(spark):
    rows = [(1, f"v{i % 37:02d}") for i in range(300)] + [(2, "a"), (2, "b"), (2, "a"), (3, None)]
    df = spark.createDataFrame(rows, "k long, v string")
    windowed = sorted(tuple(r) for r in with_occurrence(df, ["k"], copies_share_key=False).collect())
    split = sorted(tuple(r) for r in with_occurrence(df, ["k"], copies_share_key=False,
                                                     hot_contents=5,
                                                     hot_sample_fraction=1.0).collect())
    assert windowed == split
    assert sorted(o for k, _, o in split if k == 1) == list(range(1, 301))
