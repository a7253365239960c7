"""Block sets on storage: rows by write and block, plus stored settings.

Layout of a block set at ``root``::

    root/write=<id>/block_id=<b>/part-*.parquet   rows of block b, each file in batch order
    root/_blockset/                               one JSON row: K, seed, key columns, ...
    root/_batches/                                Parquet: batch file -> batch_id and its write

A build, an append and a micro-batch of a stream are each one write into a
folder of its own.  Rows count from the moment their write is listed in
``_batches``; a write that broke off before that is never read, so it can
simply be tried again.  Nothing is overwritten or deleted.

Empty blocks leave no directory, so K and the seed are stored beside the
data; appends and re-reads use them.  All files are written through Spark,
so any Hadoop file system works.  Sets without a batch list, such as lines
written as ``root/block_id=<b>/``, can be read too.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batches import BATCH_ID
from ..operators.blocks import BLOCK_ID

META_DIR = "_blockset"
BATCHES_DIR = "_batches"
WRITE = "write"
BATCH_LIST = f"batch_file string, {BATCH_ID} int, {WRITE} string, origin string"


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_meta(spark: SparkSession, root: str, meta: dict, mode: str = "errorifexists") -> None:
    (spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string")
     .coalesce(1).write.mode(mode).text(f"{root}/{META_DIR}"))


def read_meta(spark: SparkSession, root: str) -> dict:
    rows = spark.read.text(f"{root}/{META_DIR}").collect()
    if len(rows) != 1:
        raise ValueError(f"no block-set settings under {root}")
    return json.loads(rows[0][0])


def add_write(routed: DataFrame, root: str, batches: DataFrame, origin: str | None = None) -> None:
    """Store rows routed by :func:`route_to_blocks`, then list their batches.

    ``origin`` names the step of a stream that the rows come from.
    """
    write = f"w{uuid.uuid4().hex}"
    routed.write.mode("errorifexists").partitionBy(BLOCK_ID).parquet(f"{root}/{WRITE}={write}")
    (batches.select("batch_file", BATCH_ID, F.lit(write).alias(WRITE),
                    F.lit(origin).cast("string").alias("origin"))
     .coalesce(1).write.mode("append").parquet(f"{root}/{BATCHES_DIR}"))


def write_block_set(routed: DataFrame, root: str, meta: dict, batches: DataFrame) -> None:
    """Write routed rows as a new block set.

    Fails if ``root`` exists: an existing block set is never overwritten.
    """
    spark = routed.sparkSession
    if path_exists(spark, root):
        raise ValueError(f"block set exists already: {root}")
    write_meta(spark, root, meta)
    add_write(routed, root, batches)


def read_writes(spark: SparkSession, root: str, writes: Sequence[str]) -> DataFrame:
    """Rows of the given writes with their ``block_id``."""
    folders = [f"{root}/{WRITE}={w}" for w in writes]
    return spark.read.option("basePath", root).parquet(*folders).drop(WRITE)


def read_block_set(spark: SparkSession, root: str) -> DataFrame:
    """All stored rows with their ``block_id``."""
    if not path_exists(spark, f"{root}/{BATCHES_DIR}"):
        return spark.read.option("basePath", root).parquet(root)
    listed = read_batches(spark, root).select(WRITE).distinct().collect()
    return read_writes(spark, root, sorted(r[0] for r in listed))


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """The batch list; empty for a set that has no write yet."""
    if not path_exists(spark, f"{root}/{BATCHES_DIR}"):
        return spark.createDataFrame([], BATCH_LIST)
    return spark.read.schema(BATCH_LIST).parquet(f"{root}/{BATCHES_DIR}")


def check_block_ids(ids: Iterable[int], k: int) -> list[int]:
    ids = [int(i) for i in ids]
    bad = [i for i in ids if i < 0 or i >= k]
    if bad:
        raise ValueError(f"block ids {bad} outside [0, {k})")
    return ids


def read_blocks(spark: SparkSession, root: str, ids: Sequence[int]) -> DataFrame:
    """Rows of the chosen blocks only.

    The filter is on the partition column with literal ids, so the files of
    other blocks are pruned before the scan and never opened.
    """
    meta = read_meta(spark, root)
    ids = check_block_ids(ids, int(meta["k"]))
    return read_block_set(spark, root).where(F.col(BLOCK_ID).isin(ids))
