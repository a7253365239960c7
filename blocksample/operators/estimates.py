"""Estimates of whole-table quantities from the rows of one block.

Each function takes the rows of one or a few random-sample blocks (however they
were selected: filtered from a freshly blocked table, or read from a
written block set with only that block's files opened) and K, the number
of blocks, and returns estimates with their error bounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import Z_999, dkw_bound
from . import features as feat
from .distribution import cumulative_values, quantiles_by_group

# Two-sided normal quantile for 95% confidence.
Z_95 = 1.96
DEFAULT_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def feature_means(block: DataFrame, width: int = feat.WIDTH) -> DataFrame:
    """Per feature: values counted, their mean and a 99.9% half-width."""
    s = feat.feature_summary(block, None, width)
    return s.select(F.col("feature").cast("int").alias("feature"),
                    F.col("n").cast("long").alias("n"),
                    F.col("mean").alias("estimate"),
                    (F.lit(Z_999) * F.col("stddev") / F.sqrt("n")).alias("half_width"))


def label_rate(block: DataFrame, block_id: int) -> DataFrame:
    """Share of label 1.0 among labelled rows, with a DKW half-width."""
    agg = block.where(F.col("label").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == 1.0).cast("double")).alias("estimate"))
    return agg.select(F.lit(block_id).cast("int").alias("block_id"),
                      F.col("n").cast("long").alias("n"), "estimate",
                      F.when(F.col("n") > 0, dkw_bound("n")).alias("half_width"))


def row_counts(block: DataFrame, k: int, by: str = "batch_file") -> DataFrame:
    """Rows seen per ``by`` value and in total (null ``by``), scaled by K."""
    per = block.rollup(by).agg(F.count(F.lit(1)).alias("seen"))
    return per.select(by, F.col("seen").cast("long").alias("seen"),
                      (F.col("seen") * k).cast("long").alias("estimate"))


def feature_quantiles(block: DataFrame, probs: Sequence[float] = DEFAULT_QUANTILES,
                      width: int = feat.WIDTH) -> DataFrame:
    """Per feature and q, the block value of rank max(1, ceil(q * m))."""
    vals = feat.feature_values(block, width)
    q = quantiles_by_group(vals, "value", "feature", probs)
    return q.select(F.col("feature").cast("int").alias("feature"), "q", "value")


def median_gaps(sample: DataFrame, sampled_share: float, width: int = feat.WIDTH) -> DataFrame:
    """Per feature, the median of signal rows less that of background rows, with a
    95% interval for the same gap in the whole table.

    ``sample`` holds the rows of random blocks that make up ``sampled_share`` of
    the table.  The rank of the whole table's median among n sampled values
    strays from n/2 by sqrt(n)/2, less where little is left unsampled, which
    brackets each median by two sampled values.  The brackets of both medians
    are combined as independent errors are: by their root sum of squares.  No
    assumption is made on how values are distributed.

    Rows with other labels or vectors of another width, and null or NaN values,
    don't count.  A feature without values on one side has null estimates.
    """
    values = feat.feature_values(sample.where(F.col("label").isin(0.0, 1.0)), width, keep=["label"])
    ranked = cumulative_values(values, "value", ["label"], ["feature"])
    n = F.col("n_group")
    half = F.lit(Z_95 / 2 * math.sqrt(1 - sampled_share)) / F.sqrt(n)

    def value_at(label: float, share: Column) -> Column:
        rank = F.greatest(F.lit(1), F.least(n, F.ceil(share * n)))
        reached = (F.col("cum_group") >= rank) & (F.col("cum_group") - F.col("_c") < rank)
        return F.max(F.when((F.col("label") == label) & reached, F.col("value")))

    medians = ranked.groupBy("feature").agg(*[c for side, label in (("s", 1.0), ("b", 0.0)) for c in (
        F.max(F.when(F.col("label") == label, n)).alias(f"{side}_n"),
        value_at(label, 0.5 - half).alias(f"{side}_low"), value_at(label, F.lit(0.5)).alias(f"{side}_mid"),
        value_at(label, 0.5 + half).alias(f"{side}_high"))])
    gap = F.col("s_mid") - F.col("b_mid")
    down = F.hypot(F.col("s_mid") - F.col("s_low"), F.col("b_high") - F.col("b_mid"))
    up = F.hypot(F.col("s_high") - F.col("s_mid"), F.col("b_mid") - F.col("b_low"))
    known = gap.isNotNull()  # greatest and least would skip a null
    features = sample.sparkSession.range(width).select(F.col("id").cast("int").alias("feature"))
    return features.join(F.broadcast(medians), "feature", "left").select(
        "feature", F.coalesce("s_n", F.lit(0)).cast("long").alias("n_signal"),
        F.coalesce("b_n", F.lit(0)).cast("long").alias("n_background"), gap.alias("estimate"),
        F.when(known, F.greatest(gap - down, F.col("s_low") - F.col("b_high"))).alias("low"),
        F.when(known, F.least(gap + up, F.col("s_high") - F.col("b_low"))).alias("high"))
