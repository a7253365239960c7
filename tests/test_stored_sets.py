"""Jobs on block sets of any table and on sets that are already stored."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blocksample.operators.sampling import is_test
from blocksample.plans import blocksets, classifiers, terrain
from blocksample.plans.records import records
from blocksample.sources.blockstore import read_blocks


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_any_table_as_ordered_blocks(spark):
    work = tempfile.mkdtemp(prefix="table-")
    # Made-up rows: repeated rows, shared keys and nulls in two files.
    a = [(1, "x", 0.5), (1, "x", 0.5), (None, "y", None)] + [(7, "same", 1.0)] * 400
    b = [(1, "other", 2.0), (None, None, None)] + [(7, "late", 1.0)] * 400
    for name, rows in (("a", a), ("b", b)):
        spark.createDataFrame(rows, "id int, name string, v double").coalesce(1).write.parquet(f"{work}/in/{name}")
    out = blocksets.build_table_blocks(spark, f"{work}/in", f"{work}/set", ["id"], k=4, seed=1)
    want = [(*r, 0) for r in a] + [(*r, 1) for r in b]
    assert _rows(out.drop("block_id")) == sorted(want, key=repr)
    # Rows that share a key are spread over the blocks.
    sizes = [r["count"] for r in out.groupBy("block_id").count().collect()]
    assert len(sizes) == 4 and min(sizes) > 120
    for f in glob.glob(os.path.join(f"{work}/set", "write=*", "block_id=*", "*.parquet")):
        ids = pq.read_table(f, columns=["batch_id"]).column(0).to_pylist()
        assert ids == sorted(ids)
    again = blocksets.build_table_blocks(spark, f"{work}/in", f"{work}/again", ["id"], k=4, seed=1)
    assert _rows(again) == _rows(out)
    with pytest.raises(ValueError, match="exists"):
        blocksets.build_table_blocks(spark, f"{work}/in", f"{work}/set", ["id"])


def test_training_on_a_stored_block(spark, small):
    root = tempfile.mkdtemp(prefix="stored-") + "/set"
    blocksets.build_ordered_blocks(spark, small, root, k=2, seed=5)
    got = classifiers.train_on_stored_block(spark, records(spark, small), root, seed=9).collect()
    assert sorted(r.algorithm for r in got) == ["decision_tree", "logistic_regression", "random_forest"]
    usable = classifiers.feat.usable()
    block = read_blocks(spark, root, [got[0].block_id])
    assert {r.n_train for r in got} == {block.where(usable & ~is_test(["rec_id"], 9)).count()}
    assert {r.n_test for r in got} == {records(spark, small).where(usable & is_test(["rec_id"], 9)).count()}


def test_histograms_of_stored_vectors_equal_those_of_arrays(spark, small):
    work = tempfile.mkdtemp(prefix="vectors-")
    terrain.write_cover_blocks(spark, small, f"{work}/vectors", k=3, as_vectors=True)
    terrain.write_cover_blocks(spark, small, f"{work}/arrays", k=3)
    vectors = terrain.stored_block_histograms(spark, f"{work}/vectors", n=3)
    assert _rows(vectors) == _rows(terrain.stored_block_histograms(spark, f"{work}/arrays", n=3))
    summed = vectors.groupBy("data").agg(F.sum("count").alias("count"))
    assert _rows(summed) == _rows(terrain.whole_feature_histogram(spark, small).select("data", "count"))
    with pytest.raises(ValueError):
        terrain.stored_block_histograms(spark, f"{work}/arrays", n=4)
