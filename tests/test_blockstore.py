"""Written block sets: layout, order inside files, pruning, append, compaction."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blocksample.functions.hashing import pick_ids
from blocksample.plans import blocksets
from blocksample.plans.records import records, with_blocks
from blocksample.sources.blockstore import read_block_set, read_blocks, read_meta


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture(scope="module")
def built(spark, small):
    root = tempfile.mkdtemp(prefix="blocks-") + "/set"
    blocksets.build_ordered_blocks(spark, small, root, k=6, seed=5)
    return root


def test_every_row_once_with_stored_settings(spark, small, built):
    stored = read_block_set(spark, built)
    src = records(spark, small)
    assert stored.count() == src.count()
    cols = ["rec_id", "batch_file", "label"]
    assert sorted(stored.select(*cols).collect(), key=repr) == sorted(src.select(*cols).collect(), key=repr)
    meta = read_meta(spark, built)
    assert meta["k"] == 6 and meta["seed"] == 5


def test_batch_order_never_decreases_inside_files(built):
    files = glob.glob(os.path.join(_local(built), "write=*", "block_id=*", "*.parquet"))
    assert files
    for f in files:
        ids = pq.read_table(f, columns=["batch_id"]).column(0).to_pylist()
        assert ids == sorted(ids)


def test_order_holds_for_shuffled_input(spark, small):
    root = tempfile.mkdtemp(prefix="blocks-") + "/set"
    df = records(spark, small).repartition(5).sortWithinPartitions(F.rand(11))
    ranks = blocksets.batch_ranks(df)
    blocksets._write_blocks(blocksets.join_small(df, ranks, "batch_file"), root, 4, 1, 2, ranks)
    for f in glob.glob(os.path.join(_local(root), "write=*", "block_id=*", "*.parquet")):
        ids = pq.read_table(f, columns=["batch_id"]).column(0).to_pylist()
        assert ids == sorted(ids)
    assert len(glob.glob(os.path.join(_local(root), "write=*", "block_id=0", "*.parquet"))) <= 2


def test_existing_target_is_refused(spark, small, built):
    with pytest.raises(Exception):
        blocksets.build_ordered_blocks(spark, small, built, k=6, seed=5)


def test_chosen_blocks_prune_other_directories(spark, built):
    ids = pick_ids(6, 2, 9)
    df = read_blocks(spark, built, ids)
    plan = df._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "block_id" in partition_filters and "IN (" in partition_filters
    assert {r[0] for r in df.select("block_id").distinct().collect()} <= set(ids)


def test_ids_outside_k_are_an_error(spark, built):
    with pytest.raises(ValueError):
        read_blocks(spark, built, [6])


def test_blocks_match_direct_assignment(spark, small, built):
    direct = with_blocks(records(spark, small).select("rec_id"), 6, 5)
    stored = read_block_set(spark, built).select("rec_id", "block_id")
    assert sorted(direct.collect()) == sorted(stored.collect())


def test_append_equals_building_at_once_and_refuses_repeats(spark, small):
    root = tempfile.mkdtemp(prefix="blocks-") + "/set"
    rows = records(spark, small)
    files = sorted(r[0] for r in rows.select("batch_file").distinct().collect())
    early = rows.where(F.col("batch_file").isin(files[: len(files) // 2]))
    late = rows.where(~F.col("batch_file").isin(files[: len(files) // 2]))
    ranks = blocksets.batch_ranks(early)
    blocksets._write_blocks(blocksets.join_small(early, ranks, "batch_file"), root, 5, 3, 1, ranks)
    blocksets.append_batches(spark, root, late)
    got = read_block_set(spark, root).select("rec_id", "block_id")
    want = with_blocks(rows.select("rec_id"), 5, 3)
    assert sorted(got.collect()) == sorted(want.collect())
    with pytest.raises(ValueError, match="already"):
        blocksets.append_batches(spark, root, late)
    compacted = blocksets.compact(spark, root, root + "-compact")
    assert sorted(compacted.select("rec_id", "block_id").collect()) == sorted(want.collect())
    for d in glob.glob(os.path.join(_local(root + "-compact"), "write=*", "block_id=*")):
        assert len(glob.glob(os.path.join(d, "*.parquet"))) == 1


def test_record_with_a_third_of_rows_as_copies_is_spread(spark, small):
    rows = records(spark, small)
    n = rows.count()
    one = rows.limit(1)
    copies = one.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("_x")).drop("_x")
    work = tempfile.mkdtemp(prefix="skew-")
    rows.unionByName(copies).write.parquet(f"{work}/collision_records.parquet")
    root = f"{work}/blocks"
    blocksets.build_ordered_blocks(spark, work, root, k=4, seed=42, files_per_block=2)
    sizes = [pq.ParquetFile(f).metadata.num_rows
             for f in glob.glob(os.path.join(root, "write=*", "block_id=*", "*.parquet"))]
    assert len(sizes) == 8 and sum(sizes) == n + n // 2
    assert max(sizes) < 1.5 * min(sizes)
    hot = one.first()["rec_id"]
    per_block = read_block_set(spark, root).where(F.col("rec_id") == hot).groupBy("block_id").count().collect()
    assert len(per_block) == 4


def test_estimates_from_a_stored_block_equal_those_from_the_table(spark, small, built):
    from blocksample.plans import records as R

    def rows(df):
        return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()),
                      key=repr)
    assert rows(R.stored_label_rate(spark, built, 9)) == rows(R.estimate_label_rate(spark, small, 6, 5, 9))
    assert rows(R.stored_row_counts(spark, built, 9)) == rows(R.estimate_row_counts(spark, small, 6, 5, 9))
    assert rows(R.stored_feature_means(spark, built, 9)) == rows(R.estimate_feature_means(spark, small, 6, 5, 9))
    assert rows(R.stored_feature_quantiles(spark, built, 9)) == rows(R.approx_feature_quantiles(spark, small, 6, 5, 9))
    # Quantiles read the block once, into a checkpoint, so the scan that all
    # of these estimates start from is checked itself.
    for df in (R.stored_feature_means(spark, built, 9), R._stored_block(spark, built, 9)[0]):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [" in plan and "block_id" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_health_check_passes_a_built_set_and_catches_disorder(spark, small, built):
    ok = blocksets.block_set_health(spark, built).collect()
    assert len(ok) == 6 and all(r.ordered and r.in_range for r in ok)
    assert sum(r.n_rows for r in ok) == records(spark, small).count()
    # A set whose files were written without the batch sort.
    root = tempfile.mkdtemp(prefix="blocks-") + "/unsorted"
    stored = read_block_set(spark, built)
    (stored.repartition(1).sortWithinPartitions("block_id", "rec_id")
     .write.partitionBy("block_id").parquet(root))
    blocksets.write_meta(spark, root, {"k": 6, "seed": 5})
    bad = blocksets.block_set_health(spark, root).collect()
    assert not all(r.ordered for r in bad)
