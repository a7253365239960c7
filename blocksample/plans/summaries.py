"""Stored summaries of block sets, and requests answered from them alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.blocks import BLOCK_ID
from ..operators.sketches import sketch_blocks, sketched_quantiles
from ..session import new_work_path
from ..sources.blockstore import WRITE, check_block_ids, read_batches, read_meta, read_writes
from .blocksets import build_ordered_blocks
from .records import SEED

SKETCHES_DIR = "_sketches"
N_FEATURES = 28
SHARES = (0.01, 0.25, 0.5, 0.75, 0.99)


def summarize_blocks(spark: SparkSession, root: str, width: int = N_FEATURES) -> None:
    """Store a summary of every write of a block set that has none yet, so a set
    that grows is summarized by reading its new rows only."""
    writes = {r[0] for r in read_batches(spark, root).select(WRITE).distinct().collect()}
    for write in sorted(writes):
        # One file each, so a summary is there as a whole or not at all.
        target = f"{root}/{SKETCHES_DIR}/{WRITE}={write}"
        hadoop = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/_SUCCESS")
        if not hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop):
            sketch_blocks(read_writes(spark, root, [write]), width).coalesce(1).write.mode("append").parquet(target)


def block_quantiles(spark: SparkSession, root: str, blocks: Sequence[int] | None = None,
                    shares: Sequence[float] = SHARES, width: int = N_FEATURES) -> DataFrame:
    """Quantiles and distinct counts of chosen blocks (default: all) from their
    stored summaries; the blocks' rows are not opened."""
    sketches = spark.read.option("basePath", f"{root}/{SKETCHES_DIR}").parquet(f"{root}/{SKETCHES_DIR}")
    if blocks is not None:
        sketches = sketches.where(F.col(BLOCK_ID).isin(check_block_ids(blocks, int(read_meta(spark, root)["k"]))))
    return sketched_quantiles(sketches, width, shares)


def block_sketch_quantiles(spark: SparkSession, data_dir: str, k: int = 10, seed: int = SEED,
                           blocks: Sequence[int] | None = None, shares: Sequence[float] = SHARES) -> DataFrame:
    """Build a block set of the records, summarize it and answer from the summaries."""
    root = new_work_path(spark, "summarized-blocks")
    build_ordered_blocks(spark, data_dir, root, k, seed)
    summarize_blocks(spark, root)
    return block_quantiles(spark, root, blocks, shares)
