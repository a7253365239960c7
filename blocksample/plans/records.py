"""Jobs over landed measurement records (``collision_records``).

A record is identified by ``rec_id``; rows sharing a ``rec_id`` are exact
re-deliveries, and each copy is its own row (its identity adds the copy's
occurrence number).  A batch is one landed file (``batch_file``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import block_order, pick_ids
from ..functions.stats import Z_999, dkw_bound, two_sample_bound
from ..operators import estimates as est
from ..operators import features as feat
from ..operators.batches import BATCH_ID, batch_ranks, tag_batches
from ..operators.blocks import (BLOCK_ID, assign_blocks, batch_block_balance,
                                block_positions, block_size_uniformity, block_summary)
from ..operators.distribution import cdf_gaps, successive_gaps
from ..operators.joint import joint_distances
from ..operators.sampling import sample_blocks, train_test_split
from ..sources.blockstore import read_blocks, read_meta
from ..sources.tables import read_table

TABLE = "collision_records"
KEY = ["rec_id"]
SEED = 42
K = 10
RECORD_COLUMNS = ["rec_id", "batch_file", "arrived_at", "detected_at", "label", "features"]
LATE_AFTER_HOURS = 24


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def with_blocks(df: DataFrame, k: int, seed: int, keep_occ: bool = False) -> DataFrame:
    """Records with ``block_id`` from the row identity (rec_id, copy number)."""
    return assign_blocks(df, k, seed, KEY, copies_share_key=True, keep_occ=keep_occ)


# -- tagging and assignment -------------------------------------------------

def assign_record_blocks(spark, data_dir, k: int = K, seed: int = SEED) -> DataFrame:
    """rec_id and its block for every row, copies kept."""
    return with_blocks(records(spark, data_dir).select("rec_id"), k, seed) \
        .select("rec_id", BLOCK_ID)


def tag_record_batches(spark, data_dir) -> DataFrame:
    """rec_id, batch_file and the batch's 0-based rank by path."""
    df = records(spark, data_dir).select("rec_id", "batch_file")
    return tag_batches(df).select("rec_id", "batch_file", BATCH_ID)


def _blocked_batches(spark, data_dir, k, seed, keep_occ=False) -> DataFrame:
    df = records(spark, data_dir).select("rec_id", "batch_file")
    return with_blocks(tag_batches(df), k, seed, keep_occ=keep_occ)


def record_block_summary(spark, data_dir, k: int = K, seed: int = SEED) -> DataFrame:
    """Rows and distinct batches per block, empty blocks included."""
    return block_summary(_blocked_batches(spark, data_dir, k, seed), k)


def record_batch_block_balance(spark, data_dir, k: int = K, seed: int = SEED) -> DataFrame:
    """Rows per (batch, block) and each block's share of its batch."""
    return batch_block_balance(_blocked_batches(spark, data_dir, k, seed), k) \
        .select(BATCH_ID, BLOCK_ID, "n_rows", "share")


def record_block_size_uniformity(spark, data_dir, k: int = K, seed: int = SEED) -> DataFrame:
    """Chi-square uniformity of block sizes, whole table and per batch."""
    return block_size_uniformity(_blocked_batches(spark, data_dir, k, seed), k)


def record_block_positions(spark, data_dir, k: int = K, seed: int = SEED) -> DataFrame:
    """Each row's 1-based position in its block, earlier batches first."""
    df = _blocked_batches(spark, data_dir, k, seed, keep_occ=True)
    total = records(spark, data_dir).count()
    return block_positions(df, k, KEY, seed, total_rows=total).select(
        "rec_id", BATCH_ID, BLOCK_ID, "pos")


# -- batch description --------------------------------------------------------

def batch_summary(spark, data_dir) -> DataFrame:
    """Per batch file: rank, arrival, rows, distinct records, copies,
    event-time range, rows without time and late rows."""
    df = records(spark, data_dir)
    late = F.col("detected_at") < F.col("arrived_at") - F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    per_file = df.groupBy("batch_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("rec_id").alias("n_records"),
        F.min("detected_at").alias("min_detected"),
        F.max("detected_at").alias("max_detected"),
        F.count_if(F.col("detected_at").isNull()).alias("n_no_time"),
        F.count_if(late).alias("n_late"))
    ranked = per_file.join(batch_ranks(df), "batch_file")
    return ranked.select(
        "batch_file", BATCH_ID, "arrived_at", "n_rows", "n_records",
        (F.col("n_rows") - F.col("n_records")).alias("n_copies"),
        "min_detected", "max_detected", "n_no_time", "n_late")


def batch_drift_report(spark, data_dir) -> DataFrame:
    """Per batch and feature, the KS distance from the batch before, flagged
    when it exceeds what two samples of one distribution would show."""
    df = tag_batches(records(spark, data_dir).select("batch_file", "features"))
    gaps = successive_gaps(feat.feature_values(df, feat.WIDTH, keep=[BATCH_ID]), "value", BATCH_ID, ["feature"])
    return gaps.select(BATCH_ID, "feature", "n", "n_before", "gap",
                       two_sample_bound("n", "n_before").alias("bound")) \
        .withColumn("drifted", F.col("gap") > F.col("bound"))


# -- features -------------------------------------------------------------------

def extract_record_feature(spark, data_dir, i: int = 0) -> DataFrame:
    """rec_id and element i of its feature vector for every row."""
    return records(spark, data_dir).select("rec_id", feat.element(i).alias("value"))


def invalid_records(spark, data_dir) -> DataFrame:
    """Rows that cannot feed the classifiers, with the first problem."""
    df = records(spark, data_dir)
    problem = feat.first_problem()
    return (df.select("rec_id", "batch_file", problem.alias("problem"),
                      F.size("features").alias("_len"), F.col("features").isNull().alias("_nv"))
            .where(F.col("problem").isNotNull())
            .select("rec_id", "batch_file", "problem",
                    F.when(~F.col("_nv"), F.col("_len")).cast("int").alias("n_values")))


def validate_records(spark, data_dir, quarantine_path: str | None = None) -> DataFrame:
    """Write the problem rows as a quarantine table (a fresh folder of the
    work area unless ``quarantine_path`` is given) and return them."""
    from ..session import new_work_path
    path = quarantine_path or new_work_path(spark, "records-quarantine")
    invalid_records(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def block_label_balance(spark, data_dir, k: int = K, seed: int = SEED) -> DataFrame:
    """Signal share per block beside the whole table's share."""
    df = with_blocks(records(spark, data_dir).select("rec_id", "label"), k, seed)
    labelled = df.where(F.col("label").isNotNull())
    per = labelled.rollup(BLOCK_ID).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 1.0).alias("n_signal"))
    ids = spark.range(k).select(F.col("id").cast("int").alias(BLOCK_ID))
    blocks = ids.join(per.where(F.col(BLOCK_ID).isNotNull()), BLOCK_ID, "left")
    whole = per.where(F.col(BLOCK_ID).isNull())
    out = blocks.unionByName(whole).select(
        BLOCK_ID, F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_signal", F.lit(0)).cast("long").alias("n_signal"))
    return out.withColumn("signal_share",
                          F.when(F.col("n_rows") > 0, F.col("n_signal") / F.col("n_rows")))


def block_feature_summary(spark, data_dir, k: int = K, seed: int = SEED) -> DataFrame:
    """Count, mean, stddev, min, max per block and feature, and for the whole."""
    df = with_blocks(records(spark, data_dir).select("rec_id", "features"), k, seed)
    stats = feat.feature_summary(df, BLOCK_ID).select(
        F.col(BLOCK_ID).cast("int").alias(BLOCK_ID), F.col("feature").cast("int").alias("feature"),
        F.col("n").cast("long").alias("n"), "mean", "stddev", "min", "max")
    # Every block id 0..K-1 gets its 28 rows, an empty block with n = 0.
    grid = (spark.range(k).select(F.col("id").cast("int").alias(BLOCK_ID))
            .select(BLOCK_ID, F.explode(F.sequence(F.lit(0), F.lit(feat.WIDTH - 1))).alias("feature")))
    blocks = (grid.join(stats.where(F.col(BLOCK_ID).isNotNull()), [BLOCK_ID, "feature"], "left")
              .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))
    return blocks.unionByName(stats.where(F.col(BLOCK_ID).isNull()))


def block_whole_cdf_gap(spark, data_dir, k: int = K, seed: int = SEED, i: int = 0) -> DataFrame:
    """KS distance of each block's feature-i distribution from the whole's,
    against the DKW bound for the block size."""
    df = with_blocks(records(spark, data_dir).select("rec_id", "features"), k, seed)
    v = feat.element(i)
    vals = df.select(BLOCK_ID, v.alias("value")).where(
        F.col("value").isNotNull() & ~F.isnan("value"))
    gaps = cdf_gaps(vals, "value", BLOCK_ID)
    return gaps.select(BLOCK_ID, F.col("n").cast("long").alias("n"), "gap",
                       dkw_bound("n").alias("bound")) \
        .withColumn("within", F.col("gap") <= F.col("bound"))


# -- sampling ---------------------------------------------------------------------

def sample_record_blocks(spark, data_dir, k: int = K, seed: int = SEED, n: int = 4,
                         pick_seed: int = SEED) -> DataFrame:
    """All rows of n distinct randomly chosen blocks."""
    df = with_blocks(records(spark, data_dir), k, seed)
    return sample_blocks(df, k, n, pick_seed).select(*RECORD_COLUMNS, BLOCK_ID)


def sample_one_record_block(spark, data_dir, k: int = K, seed: int = SEED,
                            pick_seed: int = SEED) -> DataFrame:
    """All rows of one randomly chosen block."""
    return sample_record_blocks(spark, data_dir, k, seed, 1, pick_seed)


def split_records(spark, data_dir, seed: int = SEED, test_share: float = 0.1) -> DataFrame:
    """rec_id and its side of a seeded ~90/10 split by rec_id."""
    df = records(spark, data_dir).select("rec_id")
    return train_test_split(df, KEY, seed, test_share)


# -- estimates from one block ---------------------------------------------------------

def _one_block(spark, data_dir, k, seed, pick_seed, cols):
    df = with_blocks(records(spark, data_dir).select(*cols), k, seed)
    block = pick_ids(k, 1, pick_seed)[0]
    return df.where(F.col(BLOCK_ID) == block), block


def estimate_feature_means(spark, data_dir, k: int = 100, seed: int = SEED,
                           pick_seed: int = SEED) -> DataFrame:
    """Each feature's mean from one block with a 99.9% half-width."""
    block, _ = _one_block(spark, data_dir, k, seed, pick_seed, ["rec_id", "features"])
    return est.feature_means(block)


def estimate_label_rate(spark, data_dir, k: int = 100, seed: int = SEED,
                        pick_seed: int = SEED) -> DataFrame:
    """Signal share from one block with a DKW half-width."""
    block, bid = _one_block(spark, data_dir, k, seed, pick_seed, ["rec_id", "label"])
    return est.label_rate(block, bid)


def estimate_row_counts(spark, data_dir, k: int = 100, seed: int = SEED,
                        pick_seed: int = SEED) -> DataFrame:
    """Row count of the table and of each batch seen, scaled up from one block."""
    block, _ = _one_block(spark, data_dir, k, seed, pick_seed, ["rec_id", "batch_file"])
    return est.row_counts(block, k)


def approx_feature_quantiles(spark, data_dir, k: int = 100, seed: int = SEED,
                             pick_seed: int = SEED, probs=est.DEFAULT_QUANTILES) -> DataFrame:
    """Whole-table quantiles of every feature estimated from one block."""
    block, _ = _one_block(spark, data_dir, k, seed, pick_seed, ["rec_id", "features"])
    return est.feature_quantiles(block, probs)


def estimate_median_gaps(spark, data_dir, k: int = 100, seed: int = SEED, m: int = 10,
                         pick_seed: int = SEED) -> DataFrame:
    """How far each feature's median differs between signal and background,
    estimated from m random blocks with a 95% interval."""
    df = with_blocks(records(spark, data_dir).select("rec_id", "label", "features"), k, seed)
    return est.median_gaps(sample_blocks(df, k, m, pick_seed), m / k)


# -- the same estimates from a written block set (only one block is read) ----------

def _stored_block(spark, root: str, pick_seed: int):
    k = int(read_meta(spark, root)["k"])
    block_id = pick_ids(k, 1, pick_seed)[0]
    return read_blocks(spark, root, [block_id]), block_id, k


def stored_feature_means(spark, root: str, pick_seed: int = SEED) -> DataFrame:
    """Feature means from one random block of a written block set."""
    block, _, _ = _stored_block(spark, root, pick_seed)
    return est.feature_means(block)


def stored_label_rate(spark, root: str, pick_seed: int = SEED) -> DataFrame:
    """Signal share from one random block of a written block set."""
    block, block_id, _ = _stored_block(spark, root, pick_seed)
    return est.label_rate(block, block_id)


def stored_row_counts(spark, root: str, pick_seed: int = SEED) -> DataFrame:
    """Row counts scaled up from one random block of a written block set."""
    block, _, k = _stored_block(spark, root, pick_seed)
    return est.row_counts(block, k)


def stored_feature_quantiles(spark, root: str, pick_seed: int = SEED,
                             probs=est.DEFAULT_QUANTILES) -> DataFrame:
    """Feature quantiles from one random block of a written block set."""
    block, _, _ = _stored_block(spark, root, pick_seed)
    return est.feature_quantiles(block, probs)


def blocks_needed_for_mean(spark, data_dir, k: int = 100, seed: int = SEED,
                           pick_seed: int = SEED, i: int = 0, target: float = 0.005) -> DataFrame:
    """Add blocks in random order until the mean of feature i is pinned to
    the target half-width.

    One aggregate gives (n, sum, sum of squares) per block; the running
    totals over the block order are a window over K rows.
    """
    df = with_blocks(records(spark, data_dir).select("rec_id", "features"), k, seed)
    v = feat.counted_element(i)
    per = df.groupBy(BLOCK_ID).agg(F.count(v).alias("_n"), F.sum(v).alias("_s"),
                                   F.sum(v * v).alias("_ss"))
    order = block_order(k, pick_seed)
    steps = spark.createDataFrame([(s + 1, b) for s, b in enumerate(order)],
                                  "step int, block_id int")
    w = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    run = (steps.join(F.broadcast(per), BLOCK_ID, "left").fillna(0, ["_n"])
           .select("step", BLOCK_ID,
                   F.sum("_n").over(w).alias("n"),
                   F.sum(F.coalesce("_s", F.lit(0.0))).over(w).alias("_s"),
                   F.sum(F.coalesce("_ss", F.lit(0.0))).over(w).alias("_ss")))
    mean = F.col("_s") / F.col("n")
    var = (F.col("_ss") - F.col("n") * mean * mean) / (F.col("n") - 1)
    est = run.select("step", BLOCK_ID, F.col("n").cast("long").alias("n"),
                     F.when(F.col("n") > 0, mean).alias("estimate"),
                     F.when(F.col("n") > 1, F.lit(Z_999) * F.sqrt(F.greatest(var, F.lit(0.0)))
                            / F.sqrt("n")).alias("half_width"))
    stop = F.min(F.when(F.col("half_width") <= target, F.col("step"))).over(Window.partitionBy())
    return (est.withColumn("_stop", stop)
            .where(F.col("_stop").isNull() | (F.col("step") <= F.col("_stop")))
            .drop("_stop"))




# -- how well do blocks mirror the whole? -----------------------------------------

def block_representativeness(spark, data_dir, k: int = K, seed: int = SEED) -> DataFrame:
    """Per block, the KS distance of every feature's distribution from the
    whole table's: the largest and mean gap over the 28 features and how
    many features lie within the DKW bound for the block's size."""
    df = with_blocks(records(spark, data_dir).select("rec_id", "features"), k, seed)
    vals = feat.feature_values(df, feat.WIDTH, keep=[BLOCK_ID])
    gaps = cdf_gaps(vals, "value", BLOCK_ID, within=["feature"])
    return (gaps.groupBy(BLOCK_ID)
            .agg(F.count(F.lit(1)).cast("int").alias("n_features"),
                 F.max("gap").alias("max_gap"),
                 F.avg("gap").alias("mean_gap"),
                 F.count_if(F.col("gap") <= dkw_bound("n")).cast("int").alias("n_within")))


def block_joint_distance(spark, data_dir, k: int = K, seed: int = SEED) -> DataFrame:
    """Per block, how far the relations between all features and the label
    stray from the whole table's."""
    df = with_blocks(records(spark, data_dir).select("rec_id", "label", "features"), k, seed)
    return joint_distances(df.where(feat.usable()), feat.WIDTH)


def block_ensemble_mean(spark, data_dir, k: int = 100, seed: int = SEED, pick_seed: int = SEED,
                        i: int = 0, m_max: int = 10) -> DataFrame:
    """Mean of feature i estimated by averaging the means of the first m
    random blocks (m = 1..m_max), with the between-block standard error,
    beside the whole table's mean."""
    df = with_blocks(records(spark, data_dir).select("rec_id", "features"), k, seed)
    v = feat.counted_element(i)
    per = df.groupBy(BLOCK_ID).agg(F.avg(v).alias("_mean"), F.count(v).alias("_n"))
    order = block_order(k, pick_seed)[:m_max]
    steps = spark.createDataFrame([(s + 1, b) for s, b in enumerate(order)], "m int, block_id int")
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    totals = per.agg((F.sum(F.col("_mean") * F.col("_n")) / F.sum("_n")).alias("whole_mean"))
    run = (steps.join(F.broadcast(per), BLOCK_ID, "left")
           .select("m", F.avg("_mean").over(w).alias("estimate"),
                   (F.stddev_samp("_mean").over(w) / F.sqrt(F.col("m"))).alias("std_error")))
    whole = totals.first()["whole_mean"]
    return run.select("m", "estimate", "std_error", F.lit(whole).cast("double").alias("whole_mean"))
