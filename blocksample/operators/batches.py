"""Batch tagging: the index of each row's input batch (file).

A batch is one delivered file; its index is the 0-based dense rank of the
file path in ascending byte order.  Paths rank as strings, so a file whose
name carries an early time stamp ranks early whatever its arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .distribution import PART, range_partitioned
from .joins import join_small

BATCH_ID = "batch_id"


def dense_ranks(values: DataFrame, col: str, name: str) -> DataFrame:
    """0-based dense rank of each distinct value of ``col``, computed without
    sending all values through one task.

    Distinct values are range-partitioned and sorted; each partition numbers
    its own values and the partition sizes (one row per partition) give the
    offsets.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    spread = range_partitioned(distinct, col).withColumnRenamed(PART, "_part")
    local = spread.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(col)))
    sizes = spread.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .select(col, (F.col("_offset") + F.col("_local") - 1).cast("int").alias(name)))


def batch_ranks(df: DataFrame, batch_col: str = "batch_file") -> DataFrame:
    """One row per batch file: the file and its ``batch_id``."""
    return dense_ranks(df, batch_col, BATCH_ID)


def tag_batches(df: DataFrame, batch_col: str = "batch_file") -> DataFrame:
    """Add ``batch_id`` to every row (rows of one file share it)."""
    return join_small(df, batch_ranks(df, batch_col), on=batch_col, how="left")


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Concatenate batches given in arrival order, keeping every row (UNION
    ALL), each tagged with its position in the list as ``batch_id``."""
    if not batches:
        raise ValueError("no batches to union")
    tagged = [b.withColumn(BATCH_ID, F.lit(i).cast("int")) for i, b in enumerate(batches)]
    out = tagged[0]
    for nxt in tagged[1:]:
        out = out.unionByName(nxt)
    return out
