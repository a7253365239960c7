"""Block assignment, routing and per-block reports.

A block is a column value, ``block_id`` in ``[0, K)``: each row goes to
block ``h(seed, "block", key, occurrence) mod K``.  The id depends only on
the seed, K and the row's identity, so reruns, recomputed partitions and
streams agree, and each row lands in each block with probability 1/K.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import BLOCK_SALT, FILE_SALT, bucket, seeded_hash
from ..functions.stats import chi2_sf_udf
from .batches import BATCH_ID
from .identity import OCC, occurrence_suffix, with_occurrence

BLOCK_ID = "block_id"


def block_expr(k: int, seed: int, key_cols: Sequence[str], salt: str = BLOCK_SALT,
               with_occ: bool = True):
    """The block id column for rows that carry ``_occ`` (if ``with_occ``)."""
    optional = occurrence_suffix() if with_occ else []
    return bucket(seeded_hash(seed, salt, *key_cols, optional=optional), k)


def assign_blocks(df: DataFrame, k: int, seed: int, key_cols: Sequence[str], *,
                  unique_key: bool = False, copies_share_key: bool = True,
                  keep_occ: bool = False, name: str = BLOCK_ID) -> DataFrame:
    """Add a uniform random block id in ``[0, K)`` to every row.

    ``unique_key`` declares the key unique (no occurrence numbering, no
    shuffle).  Otherwise repeated keys are numbered first (see
    :mod:`identity`), which costs one aggregate.
    """
    if k < 1:
        raise ValueError("K must be at least 1")
    if unique_key:
        out = df.withColumn(name, block_expr(k, seed, key_cols, with_occ=False))
        return out.withColumn(OCC, F.lit(1).cast("long")) if keep_occ else out
    numbered = with_occurrence(df, key_cols, copies_share_key=copies_share_key)
    out = numbered.withColumn(name, block_expr(k, seed, key_cols))
    return out if keep_occ else out.drop(OCC)


# Target size of one written block file, used to choose files per block.
TARGET_FILE_BYTES = 512 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (for a scan: the bytes of the
    columns read)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def files_per_block_for(df: DataFrame, k: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Files per block so that each written file holds about
    ``target_bytes``: a block of a 100 TB table with K = 100 is written by
    hundreds of tasks, not one.  ``df`` should be a plain scan: the estimate
    of a joined plan can be far too large."""
    return max(1, math.ceil(estimated_bytes(df) / k / target_bytes))


def route_to_blocks(df: DataFrame, k: int, seed: int, key_cols: Sequence[str], *,
                    files_per_block: int = 1, order_cols: Sequence[str] = (BATCH_ID,),
                    with_occ: bool = True) -> DataFrame:
    """Place each block's rows in their own partitions, sorted by batch.

    Partition ``block_id * files_per_block + sub`` receives the rows of one
    block, ``sub`` being a further hash of the identity, so a block can be
    written as several files of bounded size by as many tasks.  Inside each
    partition rows are sorted by ``block_id`` then ``order_cols``, so a
    partitioned write needs no further sort and every file is in batch
    order.
    """
    optional = occurrence_suffix() if with_occ else []
    sub = bucket(seeded_hash(seed, FILE_SALT, *key_cols, optional=optional), files_per_block)
    pid = (F.col(BLOCK_ID) * F.lit(files_per_block) + sub).cast("int")
    routed = df.repartitionById(k * files_per_block, pid)
    return routed.sortWithinPartitions(BLOCK_ID, *order_cols)


def block_ids(spark: SparkSession, k: int) -> DataFrame:
    return spark.range(k).select(F.col("id").cast("int").alias(BLOCK_ID))


def block_summary(df: DataFrame, k: int, batch_col: str = BATCH_ID) -> DataFrame:
    """Rows and distinct batches per block id 0..K-1, empty blocks included."""
    per_block = (df.groupBy(BLOCK_ID)
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.countDistinct(batch_col).alias("n_batches")))
    return (block_ids(df.sparkSession, k)
            .join(F.broadcast(per_block), BLOCK_ID, "left")
            .select(BLOCK_ID,
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_batches", F.lit(0)).cast("long").alias("n_batches")))


def batch_block_counts(df: DataFrame, k: int, batch_col: str = BATCH_ID) -> DataFrame:
    """Rows per (batch, block) for every batch and all K blocks, zeros included."""
    counts = df.groupBy(batch_col, BLOCK_ID).agg(F.count(F.lit(1)).alias("n_rows"))
    grid = (counts.select(batch_col).distinct()
            .select(batch_col, F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias(BLOCK_ID)))
    return (grid.join(counts, [batch_col, BLOCK_ID], "left")
            .select(batch_col, BLOCK_ID,
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def batch_block_balance(df: DataFrame, k: int, batch_col: str = BATCH_ID) -> DataFrame:
    """Rows per batch and block with each block's share of the batch."""
    counts = batch_block_counts(df, k, batch_col)
    total = F.sum("n_rows").over(Window.partitionBy(batch_col))
    return counts.withColumn("share", F.col("n_rows") / total)


def block_size_uniformity(df: DataFrame, k: int, batch_col: str = BATCH_ID) -> DataFrame:
    """Chi-square test of block sizes, for the whole table and per batch.

    chi2 sums (observed - n/K)^2 / (n/K) over all K blocks, empty ones
    included; the p-value is the chi-square upper tail with K-1 degrees of
    freedom.
    """
    counts = batch_block_counts(df, k, batch_col)
    whole = (counts.groupBy(BLOCK_ID).agg(F.sum("n_rows").alias("n_rows"))
             .select(F.lit(None).cast("int").alias(batch_col), BLOCK_ID, "n_rows"))
    both = counts.select(F.col(batch_col).cast("int").alias(batch_col), BLOCK_ID, "n_rows") \
        .unionByName(whole)
    n = F.sum("n_rows")
    stats = (both.groupBy(batch_col)
             .agg(n.alias("n_rows"),
                  F.sum(F.col("n_rows") * F.col("n_rows")).alias("_sq")))
    expected = F.col("n_rows") / F.lit(k)
    # sum((o - e)^2 / e) = sum(o^2) / e - n, since sum(o) = n and sum(e) = n.
    chi2 = F.when(F.col("n_rows") > 0, F.col("_sq") / expected - F.col("n_rows"))
    return (stats.select(batch_col, F.col("n_rows").cast("long").alias("n_rows"),
                         chi2.cast("double").alias("chi2"),
                         F.lit(k - 1).cast("int").alias("dof"))
            .withColumn("p_value", chi2_sf_udf(F.col("chi2"), F.col("dof").cast("double"))))


# Most rows, about, that one window numbers.
ROWS_PER_GROUP = 1_000_000


def block_positions(df: DataFrame, k: int, key_cols: Sequence[str], seed: int, *,
                    rows_per_group: int = ROWS_PER_GROUP, total_rows: int | None = None,
                    batch_col: str = BATCH_ID) -> DataFrame:
    """Number rows 1..size inside each block, earlier batches first.

    Rows of a (block, batch) pair are cut into ``sub`` groups by a hash of
    their identity so that no window sees more than about
    ``rows_per_group`` rows; each group is numbered by a window and shifted
    by the sizes of the groups before it (a small table of counts).
    Expects ``block_id``, ``batch_col`` and ``_occ`` columns.
    """
    if total_rows is None:
        total_rows = df.count()
    subs = max(1, math.ceil(total_rows / k / rows_per_group))
    sub = bucket(seeded_hash(seed, "position", *key_cols, optional=occurrence_suffix()), subs)
    keyed = df.withColumn("_sub", sub)
    group = [BLOCK_ID, batch_col, "_sub"]
    numbered = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group).orderBy(*key_cols, OCC)))
    sizes = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(BLOCK_ID).orderBy(batch_col, "_sub")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (numbered.join(offsets.select(*group, "_offset"), group)
            .withColumn("pos", (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_sub", "_local", "_offset"))
