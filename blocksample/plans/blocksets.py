"""Writing, reading, extending and reshaping block sets of records.

``build_ordered_blocks`` rewrites the landed batches as K random-sample
blocks: one scan, a batch tag from the ranked file list, the block id from
the row identity, one exchange that routes each block to its own tasks, a
sort by batch inside each task, and a partitioned write.  Every written
file therefore holds earlier batches before later ones.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.batches import BATCH_ID, batch_ranks, dense_ranks
from ..operators.blocks import (BLOCK_ID, assign_blocks, block_expr, block_summary,
                                files_per_block_for, route_to_blocks)
from ..operators.identity import OCC, with_occurrence
from ..operators.joins import cached, join_small, released_caches
from ..session import new_work_path
from ..sources.blockstore import (add_write, read_batches, read_block_set, read_blocks, read_meta,
                                  write_block_set, write_meta)
from ..sources.evolving import read_evolving
from ..sources.tables import read_table
from .labelled import LABEL_FIRST_CSV, parse_lines
from .records import KEY, RECORD_COLUMNS, SEED, records

BLOCK_SET_COLUMNS = RECORD_COLUMNS + [BATCH_ID, BLOCK_ID]
LOG = logging.getLogger(__name__)
# Most batch files of one write that a single task puts in order.
FEW_BATCHES = 100_000


def _write_blocks(df: DataFrame, root: str, k: int, seed: int, files_per_block: int | None,
                  ranks: DataFrame, extra_meta: dict | None = None) -> None:
    if files_per_block is None:
        files_per_block = files_per_block_for(df, k)
    numbered = with_occurrence(df, KEY, copies_share_key=True)
    blocked = numbered.withColumn(BLOCK_ID, block_expr(k, seed, KEY))
    routed = route_to_blocks(blocked, k, seed, KEY, files_per_block=files_per_block).drop(OCC)
    meta = {"k": k, "seed": seed, "key": KEY, "order": BATCH_ID, **(extra_meta or {})}
    write_block_set(routed, root, meta, ranks)


def build_ordered_blocks(spark: SparkSession, data_dir: str, root: str, k: int | None = None,
                         seed: int = SEED, files_per_block: int | None = None) -> DataFrame:
    """Write all landed records as K ordered random-sample blocks at ``root``.

    K defaults to the number of batches.  Files per block default to a size
    of about 512 MB each.  Refuses an existing ``root``.  Returns the stored
    rows (read back from ``root``).
    """
    df = records(spark, data_dir)
    ranks = batch_ranks(df).persist(StorageLevel.MEMORY_AND_DISK)
    n_batches = ranks.count()
    k = k or n_batches
    if files_per_block is None:
        files_per_block = files_per_block_for(df, k)
    tagged = join_small(df, ranks, "batch_file")
    _write_blocks(tagged, root, k, seed, files_per_block, ranks,
                  {"n_batches": n_batches})
    return read_block_set(spark, root).select(*BLOCK_SET_COLUMNS)


def build_table_blocks(spark: SparkSession, input_path: str, root: str, key_cols: list[str],
                       k: int | None = None, seed: int = SEED, files_per_block: int | None = None,
                       copies_share_key: bool = False) -> DataFrame:
    """Write any folder of Parquet files as K ordered random-sample blocks.

    Files may differ in their columns, and folder names may hold some (see
    :mod:`blocksample.sources.evolving`); all are kept.  Each file is one batch, ranked by its path; K defaults to the number of
    files.  Rows are kept as they are, repeated ones too, and rows that share
    a key are placed independently.  ``copies_share_key`` states that they
    are exact copies, which saves comparing whole rows.  Refuses an existing
    ``root``.  Returns the stored rows with ``batch_id`` and ``block_id``.
    """
    landed = read_evolving(spark, input_path, file_col="_file")
    rows = landed.drop("_file")
    taken = {BATCH_ID, BLOCK_ID} & set(rows.columns)
    if taken:
        raise ValueError(f"input has columns named {sorted(taken)}")
    ranks = dense_ranks(landed, "_file", BATCH_ID).persist(StorageLevel.MEMORY_AND_DISK)
    k = k or ranks.count()
    # Null keys are placed like a key of their own.
    filled = {f"_key_{i}": F.coalesce(F.col(c).cast("string"), F.lit("null")) for i, c in enumerate(key_cols)}
    tagged = join_small(landed, ranks, "_file").drop("_file").withColumns(filled)
    blocked = assign_blocks(tagged, k, seed, list(filled), copies_share_key=copies_share_key, keep_occ=True)
    routed = route_to_blocks(blocked, k, seed, list(filled),
                             files_per_block=files_per_block or files_per_block_for(rows, k))
    routed = routed.drop(OCC, *filled)
    write_block_set(routed, root, {"k": k, "seed": seed, "key": key_cols, "order": BATCH_ID},
                    ranks.withColumnRenamed("_file", "batch_file"))
    return read_block_set(spark, root).select(*rows.columns, BATCH_ID, BLOCK_ID)


def build_line_blocks(lines: DataFrame, root: str, k: int | None = None, seed: int = SEED,
                      files_per_block: int | None = None) -> DataFrame:
    """Write delivered label-first CSV lines (``src_file``, ``line_no``,
    ``line``) as K ordered blocks of labelled rows.

    A file is a batch; K defaults to the number of files.  Invalid lines go
    to ``<root>_quarantine`` with a reason.  Refuses an existing ``root``.
    """
    key = ["src_file", "line_no"]
    ranks = dense_ranks(lines, "src_file", BATCH_ID).persist(StorageLevel.MEMORY_AND_DISK)
    k = k or max(1, ranks.count())
    good, bad = parse_lines(lines, LABEL_FIRST_CSV)
    blocked = assign_blocks(join_small(good, ranks, "src_file"), k, seed, key, unique_key=True)
    routed = route_to_blocks(blocked, k, seed, key, with_occ=False,
                             files_per_block=files_per_block or files_per_block_for(lines, k))
    write_block_set(routed, root, {"k": k, "seed": seed, "key": key, "order": BATCH_ID},
                    ranks.withColumnRenamed("src_file", "batch_file"))
    bad.write.mode("errorifexists").parquet(root.rstrip("/") + "_quarantine")
    return read_block_set(lines.sparkSession, root).select(*key, "label", "features", BATCH_ID, BLOCK_ID)


def csv_to_ordered_blocks(spark, data_dir, k: int | None = None, seed: int = SEED) -> DataFrame:
    """Ordered blocks of the delivered measurement lines, in a fresh folder of
    the work area."""
    return build_line_blocks(read_table(spark, data_dir, "collision_csv"),
                             new_work_path(spark, "line-blocks"), k, seed)


def block_set_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and batches per block of a written set, empty blocks included."""
    k = int(read_meta(spark, root)["k"])
    return block_summary(read_block_set(spark, root), k)


def build_ordered_blocks_job(spark, data_dir, k=None, seed=SEED) -> DataFrame:
    """Build into a fresh folder of the work area, log rows per block (empty
    blocks included) and return the stored rows."""
    root = new_work_path(spark, "ordered-blocks")
    rows = build_ordered_blocks(spark, data_dir, root, k, seed)
    report = block_set_report(spark, root).orderBy(BLOCK_ID).collect()
    LOG.warning("rows per block: %s", ", ".join(f"{r[BLOCK_ID]}={r['n_rows']}" for r in report))
    return rows


def read_chosen_blocks(spark, data_dir, ids=(0, 3), k=None, seed=SEED) -> DataFrame:
    """Build a block set, then read only the chosen blocks from it."""
    root = new_work_path(spark, "ordered-blocks")
    build_ordered_blocks(spark, data_dir, root, k, seed)
    return read_blocks(spark, root, ids).select(*BLOCK_SET_COLUMNS)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions, regardless of content."""
    return df.repartition(n)


def rebalance_files(spark, data_dir, n: int = 100) -> DataFrame:
    """Rewrite the records as n Parquet files of near-equal row counts."""
    out = new_work_path(spark, "rebalanced")
    rebalance(records(spark, data_dir), n).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def reblock(df: DataFrame, k2: int, seed2: int) -> DataFrame:
    """Give stored rows a new block id for K2 and seed2; the old id is
    ignored, so the result equals blocking the original table directly."""
    base = df.drop(BLOCK_ID)
    numbered = with_occurrence(base, KEY, copies_share_key=True)
    return numbered.withColumn(BLOCK_ID, block_expr(k2, seed2, KEY)).drop(OCC)


def reblock_with_new_k(spark, data_dir, k2: int = 7, seed2: int = 7, seed: int = SEED) -> DataFrame:
    """Build a block set with the default K, then re-split it into K2 blocks."""
    root = new_work_path(spark, "ordered-blocks")
    build_ordered_blocks(spark, data_dir, root, None, seed)
    stored = read_block_set(spark, root).drop(BATCH_ID)
    return reblock(stored, k2, seed2).select("rec_id", "batch_file", "label", "features", BLOCK_ID)


def _rank_new_batches(new: DataFrame, start: int, few: bool) -> DataFrame:
    """Ids from ``start`` on for new batches, in arrival order.

    ``new`` has ``batch_file`` and ``_arrived``.  A ``few`` are numbered by one
    window, more by range-partitioned ranks.
    """
    if few:
        rank = F.row_number().over(Window.orderBy("_arrived", "batch_file")) - 1
        return new.select("batch_file", (F.lit(start) + rank).cast("int").alias(BATCH_ID))
    order = new.select("batch_file", F.struct("_arrived", "batch_file").alias("_order"))
    return (order.join(dense_ranks(order, "_order", "_rank"), "_order")
            .select("batch_file", (F.lit(start) + F.col("_rank")).cast("int").alias(BATCH_ID)))


def _count_on(numbered: DataFrame, keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Let copies of rows already stored continue the stored copies' numbers.

    ``keys`` holds the key columns of the new rows.  Only the stored key columns
    are read, filtered by the new keys (broadcast when their count allows).
    Keys are compared as structs, so null parts match.
    """
    key = F.struct(*keys.columns).alias("_key")
    before = cached(join_small(stored.select(key), keys.select(key).distinct(), "_key", "left_semi")
                    .groupBy("_key").agg(F.count(F.lit(1)).alias("_before")))
    if before.isEmpty():
        return numbered
    return (join_small(numbered.withColumn("_key", key), before, "_key", "left")
            .withColumn(OCC, F.col(OCC) + F.coalesce("_before", F.lit(0))).drop("_key", "_before"))


def add_batches(rows: DataFrame, root: str, batch_col: str, arrived_col: str, *,
                origin: str | None = None, copies_share_key: bool = True,
                files_per_block: int = 1, drop: tuple[str, ...] = ()) -> None:
    """Add landed rows to an existing block set under its stored K and seed.

    New batches get ids after the existing ones in arrival order.  A copy of
    a row already stored continues that row's count, so every row gets the
    block the whole table would give it.  Without ``origin`` a batch that the
    set holds is refused.  With it, the rows are one step of a stream: a step
    that is listed is skipped, and a batch may go on over several steps.
    ``drop`` names helper columns that are not stored.
    """
    spark = rows.sparkSession
    meta = read_meta(spark, root)
    k, seed, key = int(meta["k"]), int(meta["seed"]), list(meta["key"])
    listed = read_batches(spark, root)
    last, done = listed.agg(F.max(BATCH_ID), F.max(F.col("origin") == F.lit(origin))).first()
    if done:
        return
    with released_caches():
        files = cached(rows.groupBy(F.col(batch_col).alias("batch_file")).agg(F.min(arrived_col).alias("_arrived")))
        few = files.count() <= FEW_BATCHES

        def hinted(table: DataFrame) -> DataFrame:
            return F.broadcast(table) if few else table

        again = cached(listed.select("batch_file", BATCH_ID)
                       .join(hinted(files.select("batch_file")), "batch_file", "left_semi").distinct())
        if origin is None:
            clash = again.limit(1).collect()
            if clash:
                raise ValueError(f"batch already in the block set: {clash[0]['batch_file']}")
        new = files.join(hinted(again), "batch_file", "left_anti")
        ranks = cached(_rank_new_batches(new, 0 if last is None else int(last) + 1, few).unionByName(again))
        tagged = rows.join(hinted(ranks.withColumnRenamed("batch_file", batch_col)), batch_col).drop(*drop)
        numbered = with_occurrence(tagged, key, copies_share_key=copies_share_key)
        if last is not None:
            numbered = _count_on(numbered, rows.select(*key), read_block_set(spark, root))
        blocked = numbered.withColumn(BLOCK_ID, block_expr(k, seed, key))
        routed = route_to_blocks(blocked, k, seed, key, files_per_block=files_per_block).drop(OCC)
        add_write(routed, root, ranks, origin)


def append_batches(spark: SparkSession, root: str, new_rows: DataFrame) -> None:
    """Append newly landed record batches to an existing block set.

    A batch already in the set is refused.  An append that broke off leaves
    nothing that is read, so it can be tried again.
    """
    k = int(read_meta(spark, root)["k"])
    add_batches(new_rows.select(*RECORD_COLUMNS), root, "batch_file", "arrived_at",
                files_per_block=files_per_block_for(new_rows, k))


def append_batches_to_blocks(spark, data_dir, cut: str = "2026-01-20 00:00:00",
                             seed: int = SEED, k: int | None = None) -> DataFrame:
    """Build a block set from the batches landed before ``cut``, append the
    later ones, and return the stored rows."""
    root = new_work_path(spark, "appended-blocks")
    all_rows = records(spark, data_dir)
    cut_ts = F.to_timestamp_ntz(F.lit(cut))
    early = all_rows.where(F.col("arrived_at") < cut_ts)
    late = all_rows.where(F.col("arrived_at") >= cut_ts)
    if k is None:
        k = all_rows.select("batch_file").distinct().count()
    ranks = batch_ranks(early).persist(StorageLevel.MEMORY_AND_DISK)
    tagged = join_small(early, ranks, "batch_file")
    _write_blocks(tagged, root, k, seed, files_per_block_for(all_rows, k), ranks,
                  {"n_batches": ranks.count()})
    append_batches(spark, root, late)
    return read_block_set(spark, root).select("rec_id", "batch_file", "label", "features", BLOCK_ID)


def compact(spark: SparkSession, source: str, target: str, files_per_block: int = 1) -> DataFrame:
    """Rewrite a built, appended or streamed block set as batch-ordered files,
    one per non-empty block by default, at a new location; the source is left
    untouched."""
    meta = read_meta(spark, source)
    k, seed = int(meta["k"]), int(meta["seed"])
    routed = route_to_blocks(read_block_set(spark, source), k, seed, meta["key"],
                             files_per_block=files_per_block, with_occ=False)
    batches = read_batches(spark, source).select("batch_file", BATCH_ID).distinct()
    write_block_set(routed, target, {**meta, "compacted_from": source}, batches)
    return read_block_set(spark, target)


def compact_blocks(spark, data_dir, seed: int = SEED) -> DataFrame:
    """Compact a block set built by appending batches into one file per block."""
    source = new_work_path(spark, "appended-blocks")
    all_rows = records(spark, data_dir)
    cut_ts = F.to_timestamp_ntz(F.lit("2026-01-20 00:00:00"))
    k = all_rows.select("batch_file").distinct().count()
    early = all_rows.where(F.col("arrived_at") < cut_ts)
    ranks = batch_ranks(early).persist(StorageLevel.MEMORY_AND_DISK)
    _write_blocks(join_small(early, ranks, "batch_file"), source, k, seed,
                  files_per_block_for(all_rows, k), ranks,
                  {"n_batches": ranks.count()})
    append_batches(spark, source, all_rows.where(F.col("arrived_at") >= cut_ts))
    target = new_work_path(spark, "compacted-blocks")
    return compact(spark, source, target).select(
        "rec_id", "batch_file", "label", "features", BLOCK_ID)



def block_set_health(spark: SparkSession, root: str) -> DataFrame:
    """Check a written block set block by block.

    One row per block id 0..K-1: rows and files stored, the batch range,
    whether every file of the block keeps batch order (``ordered``), and
    whether the block's id lies inside [0, K) (``in_range``; blocks
    outside it appear as extra rows).  Row order inside a file comes from
    the Parquet row index, and each file is checked by its own window, so
    no block is gathered in one task.
    """
    k = int(read_meta(spark, root)["k"])
    rows = read_block_set(spark, root).select(
        BLOCK_ID, BATCH_ID, F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    w = Window.partitionBy("_file").orderBy("_row")
    flagged = rows.withColumn("_back", F.lag(BATCH_ID).over(w) > F.col(BATCH_ID))
    per_block = flagged.groupBy(BLOCK_ID).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("_file").alias("n_files"),
        F.min(BATCH_ID).alias("min_batch"),
        F.max(BATCH_ID).alias("max_batch"),
        F.count_if(F.coalesce("_back", F.lit(False))).alias("_out_of_order"))
    ids = spark.range(k).select(F.col("id").cast("int").alias(BLOCK_ID))
    full = ids.join(per_block, BLOCK_ID, "full")
    return full.select(
        BLOCK_ID,
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        "min_batch", "max_batch",
        (F.coalesce("_out_of_order", F.lit(0)) == 0).alias("ordered"),
        ((F.col(BLOCK_ID) >= 0) & (F.col(BLOCK_ID) < k)).alias("in_range"))


def block_set_health_job(spark, data_dir, k=None, seed=SEED) -> DataFrame:
    """Build an ordered block set from the records and check it."""
    root = new_work_path(spark, "ordered-blocks")
    build_ordered_blocks(spark, data_dir, root, k, seed)
    return block_set_health(spark, root)
