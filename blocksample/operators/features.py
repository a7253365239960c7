"""Feature-vector handling: element access, validity and per-feature stats.

Feature vectors are ``ARRAY<DOUBLE>``; conversion to MLlib vectors happens
only at the model boundary.  Stored sets may hold MLlib vectors, which
:func:`as_arrays` turns into arrays when they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "features"
WIDTH = 28


def as_arrays(df: DataFrame, features: str = FEATURES) -> DataFrame:
    """Rows with their features as arrays, whether stored so or as vectors."""
    if isinstance(df.schema[features].dataType, VectorUDT):
        return df.withColumn(features, vector_to_array(features))
    return df


def element(i: int, features: str = FEATURES) -> Column:
    """Element ``i`` (0-based); null when the vector is null or too short."""
    return F.get(F.col(features), i)


def has_bad_element(features: str = FEATURES) -> Column:
    return F.exists(F.col(features), lambda x: x.isNull() | F.isnan(x))


def usable(width: int = WIDTH, label: str = "label", features: str = FEATURES) -> Column:
    """A row that can feed a classifier: label present, exactly ``width``
    elements, none null or NaN."""
    f = F.col(features)
    return (F.col(label).isNotNull() & f.isNotNull() & (F.size(f) == width)
            & ~has_bad_element(features))


def first_problem(width: int = WIDTH, label: str = "label", features: str = FEATURES) -> Column:
    """The first problem that keeps a row from the classifiers, else null."""
    f = F.col(features)
    return (F.when(F.col(label).isNull(), "null_label")
            .when(f.isNull(), "null_vector")
            .when(F.size(f) != width, "bad_width")
            .when(F.exists(f, lambda x: x.isNull()), "null_element")
            .when(F.exists(f, lambda x: F.isnan(x)), "nan_element"))


def counted_element(i: int, width: int = WIDTH, features: str = FEATURES) -> Column:
    """Element ``i`` of a full-width vector, null when missing or NaN."""
    v = element(i, features)
    return F.when((F.size(F.col(features)) == width) & ~F.isnan(v), v)


def feature_summary(df: DataFrame, group_col: str | None, width: int = WIDTH,
                    features: str = FEATURES) -> DataFrame:
    """Count, mean, sample stddev, min and max of every feature.

    One pass with all ``5 * width`` aggregates side by side (no explode).
    With ``group_col`` the result has one row per group and feature plus a
    whole-table row with a null group, via ROLLUP.
    """
    aggs = []
    for i in range(width):
        v = counted_element(i, width, features)
        aggs += [F.count(v).alias(f"n_{i}"), F.avg(v).alias(f"mean_{i}"),
                 F.stddev_samp(v).alias(f"sd_{i}"), F.min(v).alias(f"min_{i}"),
                 F.max(v).alias(f"max_{i}")]
    if group_col:
        wide = df.rollup(group_col).agg(*aggs)
        keys = [F.col(group_col)]
    else:
        wide = df.agg(*aggs)
        keys = []
    per_feature = F.explode(F.array(*[
        F.struct(F.lit(i).alias("feature"), F.col(f"n_{i}").alias("n"),
                 F.col(f"mean_{i}").alias("mean"), F.col(f"sd_{i}").alias("stddev"),
                 F.col(f"min_{i}").alias("min"), F.col(f"max_{i}").alias("max"))
        for i in range(width)])).alias("_f")
    out = wide.select(*keys, per_feature).select(*keys, "_f.*")
    return out.withColumn("stddev", F.when(F.col("n") >= 2, F.col("stddev")))


def feature_values(df: DataFrame, width: int, keep: Sequence[str] = (),
                   features: str = FEATURES) -> DataFrame:
    """Long form (``*keep``, feature, value) of counted values of full-width
    rows, null and NaN elements dropped."""
    rows = df.where(F.size(F.col(features)) == width)
    long = rows.select(*keep, F.posexplode(F.col(features)).alias("feature", "value"))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))
