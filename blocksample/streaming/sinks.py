"""Idempotent micro-batch writes and snapshot reads."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import cached, released_caches

EPOCH = "epoch"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def micro_batch(rows: DataFrame) -> Iterator[DataFrame]:
    """The rows of a micro-batch, read once for all jobs in this block.

    A small shuffle whose result is cached would run as many tasks as a large
    one.  Here rows that are read in n tasks are shuffled into n.  Tables cached
    on the way are released at the end.
    """
    conf = rows.sparkSession.conf
    before = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(max(1, rows.rdd.getNumPartitions())))
    try:
        with released_caches():
            yield cached(rows)
    finally:
        conf.set(SHUFFLE_PARTITIONS, before)


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_cols: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under ``epoch=<id>`` partitions.

    Dynamic partition overwrite replaces exactly the partitions this batch
    writes, so a replay of the same micro-batch after a failure leaves one
    copy of its rows.
    """
    (df.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, EPOCH).parquet(path))


def epoch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame],
                 partition_cols: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(transform(batch, epoch_id), path, epoch_id, partition_cols)
    return run


def read_epochs(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by :func:`write_epoch` (epoch column kept)."""
    return spark.read.option("basePath", path).parquet(path)


def read_latest_values(spark: SparkSession, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Current value of every key of an update-mode table: each micro-batch
    wrote only the keys it changed, so take each key's row of the newest
    epoch."""
    rows = read_epochs(spark, path)
    values = [c for c in rows.columns if c not in (*key_cols, EPOCH)]
    latest = rows.groupBy(*key_cols).agg(
        F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return latest.select(*key_cols, "_v.*")



def per_trigger(max_files: int | None) -> dict[str, str]:
    """Reader options limiting files per micro-batch (no limit when None)."""
    return {"maxFilesPerTrigger": str(max_files)} if max_files else {}


def run_available(query_builder, checkpoint: str, trigger_available_now: bool = True):
    """Start a stream writer with a checkpoint, process every file already
    landed, and wait for it to finish."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
