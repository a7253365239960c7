"""Small summaries of blocks that answer questions about any of them together.

A summary holds, per block and feature, the exact number of values, a KLL sketch
of their distribution and a theta sketch of the distinct ones.  Sketches of
different blocks merge, so a request costs K small rows however large the blocks
are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import BLOCK_ID

QUANTILE_SIZE = 800  # rank error about 0.4%
DISTINCT_LOG_SIZE = 14  # relative error about 0.8%


def sketch_blocks(rows: DataFrame, width: int, features: str = "features") -> DataFrame:
    """One summary per block and feature of the rows whose vector has ``width``
    elements.  Null and NaN elements are skipped; 0.0 and -0.0 are one value."""
    values = (rows.where(F.size(features) == width)
              .select(BLOCK_ID, F.posexplode(features).alias("feature", "value"))
              .where(F.col("value").isNotNull() & ~F.isnan("value"))
              .withColumn("value", F.col("value") + F.lit(0.0)))
    return values.groupBy(BLOCK_ID, "feature").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("quantiles"),
        F.theta_sketch_agg("value", DISTINCT_LOG_SIZE).alias("distinct"))


def sketched_quantiles(sketches: DataFrame, width: int, shares: Sequence[float]) -> DataFrame:
    """Count, distinct values and quantiles of every feature over all blocks in
    ``sketches``.  A feature without values has ``n`` 0 and null quantiles."""
    merged = sketches.groupBy("feature").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("quantiles").alias("quantiles"),
        F.theta_union_agg("distinct", DISTINCT_LOG_SIZE).alias("distinct"))
    features = sketches.sparkSession.range(width).select(F.col("id").cast("int").alias("feature"))
    asked = features.join(F.broadcast(merged), "feature", "left").withColumn("asked", F.explode(F.array(*[
        F.struct(F.lit(float(q)).alias("q"), F.kll_sketch_get_quantile_double("quantiles", F.lit(float(q))).alias("value"))
        for q in shares])))
    return asked.select(
        "feature", "asked.q", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.theta_sketch_estimate("distinct"), F.lit(0)).cast("long").alias("n_distinct"), "asked.value")
