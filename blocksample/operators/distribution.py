"""Exact cumulative counts in global value order, without a single-task sort.

Counts per (value, group) are range-partitioned on the value.  Each range
partition computes running sums locally; the totals of the earlier
partitions (a table of at most #partitions x #groups rows) shift them to
global positions.  This gives exact empirical CDFs for any data size, which
the distribution distances and block quantiles are built on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ..session import work_dir
from .joins import cached, join_small

PART = "_part"
COUNT = "_c"
# Values that one task sorts, about.
VALUES_PER_PART = 1_000_000
# Share of values sampled to find very common ones.
SAMPLE_FRACTION = 0.001


def range_partitioned(df: DataFrame, *order_cols: str) -> DataFrame:
    """``df`` range-partitioned on ``order_cols`` with its partition index.

    Checkpointed to the shared work folder, so the index stays fixed for
    every later use and survives the loss of executors.
    """
    work_dir(df.sparkSession)
    return (df.repartitionByRange(*order_cols)
            .withColumn(PART, F.spark_partition_id())
            .checkpoint(eager=True))


def cumulative_counts(counts: DataFrame, value_col: str, count_col: str,
                      groups: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Add running counts to a table of (*within, value, *groups, count).

    ``within`` columns separate independent populations (such as features);
    running counts restart for each.  Adds ``cum_group`` (count of the group
    at values <= value), ``cum_all`` (count of all groups at values <=
    value), ``at_all`` (count of all groups at exactly this value), and the
    totals ``n_group`` and ``n_all``.
    """
    return _running_counts(range_partitioned(counts, *within, value_col), value_col, count_col, groups, within)


def _spread(values: DataFrame, by: Sequence[str], n_values: int) -> tuple[DataFrame, int]:
    """Observations range-partitioned on ``by`` with ``_c``, how many a row
    stands for, and the number of partitions.

    That number follows the number of observations, so the memory of a task
    does not grow with the table.  Values that a sample shows to be very common
    are counted before they move; the others move as they are.
    """
    parts = max(1, -(-n_values // VALUES_PER_PART))
    single = F.lit(1).cast("long").alias(COUNT)
    rows = values.select("*", single)
    if parts > 1:
        common = cached(values.sample(fraction=SAMPLE_FRACTION, seed=17).groupBy(*by).count()
                        .where(F.col("count") > VALUES_PER_PART * SAMPLE_FRACTION / 4)
                        .select(*by, F.lit(True).alias("_common")))
        if common.count():
            flagged = values.join(F.broadcast(common), list(by), "left")
            rows = (flagged.where(F.col("_common").isNull()).select(*values.columns, single)
                    .unionByName(flagged.where("_common").groupBy(*values.columns)
                                 .agg(F.count(F.lit(1)).alias(COUNT))))
    return rows.repartitionByRange(parts, *by), parts


def cumulative_values(values: DataFrame, value_col: str, groups: Sequence[str],
                      within: Sequence[str] = ()) -> DataFrame:
    """:func:`cumulative_counts` of single observations (*within, value,
    *groups), with the number of equal ones in ``_c``."""
    keys = [*within, value_col, *groups]
    values = values.select(*keys)
    work_dir(values.sparkSession)
    rows, parts = _spread(values, [*within, value_col], values.count())
    parted = (rows.groupBy(*keys).agg(F.sum(COUNT).alias(COUNT))
              .withColumn(PART, F.spark_partition_id()).checkpoint(eager=True))
    return _running_counts(parted, value_col, COUNT, groups, within, parts)


def _running_counts(parted: DataFrame, value_col: str, count_col: str, groups: Sequence[str],
                    within: Sequence[str], parts: int | None = None) -> DataFrame:
    """Running counts over range partitions, each (of ``parts``, if given) in
    a task of its own."""
    groups, within = list(groups), list(within)
    upto = Window.unboundedPreceding
    local_all = F.sum(count_col).over(
        Window.partitionBy(PART, *within).orderBy(value_col).rangeBetween(upto, Window.currentRow))
    local_grp = F.sum(count_col).over(
        Window.partitionBy(PART, *within, *groups).orderBy(value_col)
        .rangeBetween(upto, Window.currentRow))
    at_all = F.sum(count_col).over(Window.partitionBy(PART, *within, value_col))
    rows = parted.repartitionById(parts, F.col(PART)) if parts else parted
    local = rows.select("*", local_all.alias("_la"), local_grp.alias("_lg"), at_all.alias("at_all"))

    totals = parted.groupBy(PART, *within, *groups).agg(F.sum(count_col).alias("_t"))
    before = Window.unboundedPreceding
    off_grp = totals.withColumn("_og", F.coalesce(F.sum("_t").over(
        Window.partitionBy(*within, *groups).orderBy(PART).rowsBetween(before, -1)), F.lit(0))) \
        .withColumn("n_group", F.sum("_t").over(Window.partitionBy(*within, *groups)))
    part_totals = totals.groupBy(PART, *within).agg(F.sum("_t").alias("_pt"))
    off_all = part_totals.withColumn("_oa", F.coalesce(F.sum("_pt").over(
        Window.partitionBy(*within).orderBy(PART).rowsBetween(before, -1)), F.lit(0))) \
        .withColumn("n_all", F.sum("_pt").over(Window.partitionBy(*within)))
    offsets = off_grp.join(off_all, [PART, *within]).select(
        PART, *within, *groups, "_og", "_oa", "n_group", "n_all")
    return (local.join(offsets, [PART, *within, *groups])
            .withColumn("cum_group", F.col("_og") + F.col("_lg"))
            .withColumn("cum_all", F.col("_oa") + F.col("_la"))
            .drop("_og", "_oa", "_lg", "_la", PART))


def _starts(*cols: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    new = np.ones(len(cols[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in cols])
    return np.flatnonzero(new)


def _before_run(cum: np.ndarray, count: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every row, the running count before its run."""
    return np.repeat(cum[starts] - count[starts], np.diff(starts, append=len(cum)))


def _widest_points(within: Sequence[str], value_col: str, group_col: str):
    """Per population and group of a range partition, the two points at which
    the group's running share is furthest above and below the pooled one.

    What lies in earlier partitions shifts all points of a partition alike, so
    no other point can hold the largest gap.
    """
    keys = [*within, group_col]

    def widest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        table = pa.Table.from_batches(batches)
        column = {c: table[c].to_numpy() for c in (value_col, COUNT, "n_group", "n_all")}
        codes = {c: pd.factorize(table[c].to_pandas(), use_na_sentinel=False)[0] for c in keys}
        population, group = np.zeros(len(table), np.int64), codes[group_col]
        for c in within:
            population = population * (codes[c].max() + 1) + codes[c]

        # One row per population, group and value, with the group's running count.
        order = np.lexsort((column[value_col], group, population))
        population, group, value = population[order], group[order], column[value_col][order]
        first = _starts(population, group, value)
        count = np.add.reduceat(column[COUNT][order], first)
        order, population, group, value = order[first], population[first], group[first], value[first]
        runs = _starts(population, group)
        cum = np.cumsum(count)
        own = cum - _before_run(cum, count, runs)

        # The pooled running count up to and before each row's value.
        pooled = np.lexsort((value, population))
        cum = np.cumsum(count[pooled])
        ties = _starts(population[pooled], value[pooled])
        base = _before_run(cum, count[pooled], _starts(population[pooled]))
        upto, before = np.empty_like(cum), np.empty_like(cum)
        before[pooled] = _before_run(cum, count[pooled], ties) - base
        upto[pooled] = np.repeat(cum[np.append(ties[1:], len(cum)) - 1], np.diff(ties, append=len(cum))) - base

        n_group, n_all = column["n_group"][order], column["n_all"][order]
        at, left = own / n_group - upto / n_all, (own - count) / n_group - before / n_all
        ends = np.append(runs[1:], len(own))
        points = []
        for a, b in zip(runs.tolist(), ends.tolist()):
            for side, best in ((at[a:b], np.argmax), (at[a:b], np.argmin)):
                i = a + int(best(side))
                points.append((own[i], upto[i]))
            for side, best in ((left[a:b], np.argmax), (left[a:b], np.argmin)):
                i = a + int(best(side))
                points.append((own[i] - count[i], before[i]))
        rows = table.select([*keys, "n_group", "n_all"]).take(pa.array(order[runs]))
        own_points, all_points = np.array(points, np.int64).reshape(-1, 4, 2).transpose(2, 0, 1)
        rows = rows.append_column("_t", pa.array(own[ends - 1]))
        for name, at_points in (("_at_group", own_points), ("_at_all", all_points)):
            rows = rows.append_column(name, pa.array(list(at_points), pa.list_(pa.int64())))
        yield from rows.to_batches()

    return widest


def _gap_points(values: DataFrame, value_col: str, group_col: str, within: Sequence[str],
                n_values: int) -> DataFrame:
    """Points (``cum_group``, ``cum_all``) among which each group's largest gap
    from the pooled distribution lies.

    ``values`` also holds ``n_group`` and ``n_all``, the sizes of the row's
    group and of its population.
    """
    within = list(within)
    keys = [*within, group_col]
    work_dir(values.sparkSession)
    rows, _ = _spread(values.select(*keys, value_col, "n_group", "n_all"), [*within, value_col], n_values)
    fields = [rows.schema[c] for c in (*keys, "n_group", "n_all")]
    schema = StructType([*fields, StructField("_t", LongType()), StructField("_at_group", ArrayType(LongType())),
                         StructField("_at_all", ArrayType(LongType()))])
    local = (rows.mapInArrow(_widest_points(within, value_col, group_col), schema)
             .withColumn(PART, F.spark_partition_id()).checkpoint(eager=True))
    # Earlier partitions shift the points; this table has a row per partition and group.
    group_before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    all_before = Window.partitionBy(*within).orderBy(PART).rangeBetween(Window.unboundedPreceding, -1)
    return (local.withColumn("_og", F.coalesce(F.sum("_t").over(group_before), F.lit(0)))
            .withColumn("_oa", F.coalesce(F.sum("_t").over(all_before), F.lit(0)))
            .select(*keys, "n_group", "n_all", "_og", "_oa", F.explode(F.arrays_zip("_at_group", "_at_all")).alias("_p"))
            .select(*keys, "n_group", "n_all", (F.col("_og") + F.col("_p._at_group")).alias("cum_group"),
                    (F.col("_oa") + F.col("_p._at_all")).alias("cum_all")))


def _group_sizes(values: DataFrame, group_col: str, within: Sequence[str]) -> tuple[DataFrame, int]:
    """Observations per population and group (``n_group``), and of all."""
    sizes = cached(values.groupBy(*within, group_col).agg(F.count(F.lit(1)).alias("n_group")))
    return sizes, sizes.agg(F.coalesce(F.sum("n_group"), F.lit(0))).first()[0]


def cdf_gaps(values: DataFrame, value_col: str, group_col: str,
             within: Sequence[str] = ()) -> DataFrame:
    """Largest gap between each group's empirical CDF and the pooled CDF.

    ``values`` holds one row per observation (*within, value, group).
    Returns one row per non-empty (*within, group): ``n`` and ``gap``.  The
    supremum over all x is reached at the group's own values, comparing both
    the CDF at x and its left limit, so only the group's points need
    evaluating.
    """
    within = list(within)
    sizes, n_values = _group_sizes(values, group_col, within)
    sizes = sizes.withColumn("n_all", F.sum("n_group").over(Window.partitionBy(*within)))
    points = _gap_points(join_small(values, sizes, [*within, group_col]), value_col, group_col, within, n_values)
    gap = F.abs(F.col("cum_group") / F.col("n_group") - F.col("cum_all") / F.col("n_all"))
    return points.groupBy(*within, group_col, F.col("n_group").alias("n")).agg(F.max(gap).alias("gap"))


def successive_gaps(values: DataFrame, value_col: str, group_col: str,
                    within: Sequence[str] = ()) -> DataFrame:
    """Largest gap between the empirical CDFs of each group and the one before
    it in the order of ``group_col``.

    Returns one row per (*within, group) but the first: ``n``, ``n_before``
    and ``gap``.  A value counts on two sides: for its own group, and as the
    predecessor of the next.
    """
    within = list(within)
    in_order = Window.partitionBy(*within).orderBy(group_col)
    sizes, n_values = _group_sizes(values, group_col, within)

    def side(to: Column, own: bool, other: Column) -> Column:
        return F.struct(to.alias("to"), F.lit(own).alias("own"), F.col("n_group"),
                        (F.col("n_group") + other).alias("n_all"))

    last, following = F.lag("n_group").over(in_order), F.lead("n_group").over(in_order)
    neighbours = sizes.select(*within, group_col, F.array(
        side(F.when(last.isNotNull(), F.col(group_col)), True, last),
        side(F.lead(group_col).over(in_order), False, following)).alias("_sides"))
    sides = (join_small(values, neighbours, [*within, group_col])
             .select(*within, value_col, F.explode("_sides").alias("_side"))
             .select(*within, value_col, F.col("_side.to").alias(group_col), F.col("_side.own").alias("_own"),
                     "_side.n_group", "_side.n_all")
             .where(F.col(group_col).isNotNull()))
    points = _gap_points(sides, value_col, "_own", [*within, group_col], 2 * n_values).where("_own")
    n_before = F.col("n_all") - F.col("n_group")
    gap = F.abs(F.col("cum_group") / F.col("n_group") - (F.col("cum_all") - F.col("cum_group")) / n_before)
    return (points.groupBy(*within, group_col, F.col("n_group").alias("n"), n_before.alias("n_before"))
            .agg(F.max(gap).alias("gap")))


def quantiles_by_group(values: DataFrame, value_col: str, group_col: str,
                       probs: Sequence[float]) -> DataFrame:
    """Exact order statistics: for each group and q, the value whose rank is
    ``max(1, ceil(q * n))`` in that group's sorted values."""
    cum = cumulative_values(values, value_col, [group_col])

    def reached(q):
        rank = F.greatest(F.lit(1), F.ceil(q * F.col("n_group")))
        return (F.col("cum_group") >= rank) & (F.col("cum_group") - F.col("_c") < rank)

    levels = F.array(*[F.lit(float(q)) for q in probs])
    return cum.select(group_col, F.explode(F.filter(levels, reached)).alias("q"), F.col(value_col).alias("value"))
