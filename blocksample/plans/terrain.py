"""Jobs over terrain measurement lines (``cover_lines``): class counts,
whole-table and per-block histograms of one feature, and histogram
estimates scaled up from a few blocks.

Lines are identified by (src_file, line_no), which is unique, so blocks need
no occurrence numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.blocks import BLOCK_ID, assign_blocks, files_per_block_for, route_to_blocks
from ..operators.features import as_arrays, element
from ..operators.sampling import pick_ids
from ..session import new_work_path, work_dir
from ..sources.blockstore import read_blocks, read_meta, write_meta
from .labelled import cover_rows, truncated

LINE_KEY = ["src_file", "line_no"]
SEED = 42
K = 12


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per class value and its share of all valid lines."""
    rows = cover_rows(spark, data_dir)
    work_dir(spark)
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 1
    return counts.withColumn("share", F.col("n") / F.lit(total))


def feature_histogram(rows: DataFrame, i: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """(by..., data, count): feature i truncated toward zero, then counted."""
    return (rows.groupBy(*by, truncated(element(i)).alias("data"))
            .agg(F.count(F.lit(1)).alias("count")))


def write_histogram_csv(hist: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Headerless CSV: one file, or one per value of ``by`` (the histogram is
    already aggregated, so a single writer task per output is cheap)."""
    if by:
        hist.repartition(*by).write.mode("errorifexists").partitionBy(*by).csv(path)
    else:
        hist.coalesce(1).write.mode("errorifexists").csv(path)


def whole_feature_histogram(spark: SparkSession, data_dir: str, i: int = 0,
                            report_path: str | None = None) -> DataFrame:
    """Exact histogram of feature i over all valid lines, written as one
    headerless CSV report."""
    hist = feature_histogram(cover_rows(spark, data_dir), i)
    path = report_path or new_work_path(spark, "histogram")
    write_histogram_csv(hist.orderBy("data"), path)
    return spark.read.schema("data int, count bigint").csv(path)


def write_cover_blocks(spark: SparkSession, data_dir: str, root: str, k: int = K,
                       seed: int = SEED, as_vectors: bool = False) -> None:
    """Valid terrain lines written as a block set (one directory per block),
    features as arrays or as dense vectors."""
    lines = cover_rows(spark, data_dir)
    if as_vectors:
        lines = lines.withColumn("features", array_to_vector("features"))
    rows = assign_blocks(lines, k, seed, LINE_KEY, unique_key=True)
    routed = route_to_blocks(rows, k, seed, LINE_KEY, files_per_block=files_per_block_for(lines, k),
                             order_cols=(), with_occ=False)
    routed.write.mode("errorifexists").partitionBy(BLOCK_ID).parquet(root)
    write_meta(spark, root, {"k": k, "seed": seed, "key": LINE_KEY})


def stored_block_histograms(spark: SparkSession, root: str, n: int = 4, pick_seed: int = SEED,
                            i: int = 0, report_path: str | None = None) -> DataFrame:
    """Histograms of feature i in n random blocks of an existing block set.

    Only the picked blocks are read.  Features may be stored as arrays or as
    vectors.  Writes one headerless CSV report per picked block.
    """
    k = int(read_meta(spark, root)["k"])
    if n > k:
        raise ValueError(f"cannot pick {n} of {k} blocks")
    chosen = as_arrays(read_blocks(spark, root, pick_ids(k, n, pick_seed)))
    path = report_path or new_work_path(spark, "block-histograms")
    write_histogram_csv(feature_histogram(chosen, i, by=[BLOCK_ID]), path, by=[BLOCK_ID])
    return (spark.read.schema("data int, count bigint, block_id int").csv(path)
            .select(BLOCK_ID, "data", "count"))


def block_feature_histograms(spark: SparkSession, data_dir: str, k: int = K, n: int = 4,
                             seed: int = SEED, pick_seed: int = SEED, i: int = 0,
                             report_path: str | None = None) -> DataFrame:
    """Write the terrain lines as a block set, then take histograms of
    feature i in n random blocks of it."""
    root = new_work_path(spark, "cover-blocks")
    write_cover_blocks(spark, data_dir, root, k, seed)
    return stored_block_histograms(spark, root, n, pick_seed, i, report_path)


def estimate_histogram_from_blocks(spark: SparkSession, data_dir: str, k: int = K, n: int = 4,
                                   seed: int = SEED, pick_seed: int = SEED,
                                   i: int = 0) -> DataFrame:
    """Whole-table histogram of feature i estimated from n random blocks:
    counts seen in the blocks scaled by K / n."""
    rows = assign_blocks(cover_rows(spark, data_dir), k, seed, LINE_KEY, unique_key=True)
    picked = rows.where(F.col(BLOCK_ID).isin(pick_ids(k, n, pick_seed)))
    hist = feature_histogram(picked, i)
    return hist.select("data", F.col("count").alias("seen"),
                       F.round(F.col("count") * k / n).cast("long").alias("estimate"))
