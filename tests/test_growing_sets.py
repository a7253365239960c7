"""Built, streamed, appended and compacted block sets share one format."""

import tempfile

import pytest
from pyspark.sql import functions as F

from blocksample.plans import blocksets
from blocksample.plans.records import records, with_blocks
from blocksample.sources.blockstore import read_block_set
from blocksample.streaming.sinks import micro_batch


def _quarters(rows):
    """The records in four groups of batches."""
    files = sorted(r[0] for r in rows.select("batch_file").distinct().collect())
    step = -(-len(files) // 4)
    return [rows.where(F.col("batch_file").isin(files[i:i + step])) for i in range(0, len(files), step)]


def _build(rows, root, k=5, seed=3):
    ranks = blocksets.batch_ranks(rows)
    blocksets._write_blocks(blocksets.join_small(rows, ranks, "batch_file"), root, k, seed, 1, ranks)


def _placed(df):
    return sorted(df.select("rec_id", "batch_file", "block_id").collect())


def test_write_that_broke_off_is_not_read_and_can_be_repeated(spark, small, monkeypatch):
    rows = records(spark, small)
    first, second = _quarters(rows)[:2]
    root = tempfile.mkdtemp(prefix="growing-") + "/set"
    _build(first, root)
    before = _placed(read_block_set(spark, root))
    def break_off(routed, root, *_):
        routed.write.partitionBy("block_id").parquet(f"{root}/write=w0")
        raise RuntimeError("lost before the batches were listed")

    with monkeypatch.context() as patch:
        patch.setattr(blocksets, "add_write", break_off)
        with pytest.raises(RuntimeError, match="lost"):
            blocksets.append_batches(spark, root, second)
    assert _placed(read_block_set(spark, root)) == before
    blocksets.append_batches(spark, root, second)
    both = first.unionByName(second)
    assert (sorted(read_block_set(spark, root).select("rec_id", "block_id").collect())
            == sorted(with_blocks(both.select("rec_id"), 5, 3).collect()))


def test_a_small_micro_batch_is_shuffled_into_few_tasks(spark):
    rows, name = spark.range(10).repartition(3), "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    with micro_batch(rows) as held:
        assert spark.conf.get(name) == "3" and held.count() == 10
    assert spark.conf.get(name) == before
