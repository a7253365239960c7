"""Row identity: a key plus the occurrence number among repeated rows.

Random choices hash a row's identity.  When a key is repeated (re-delivered
copies, repeated events) each repeat needs its own identity, otherwise all
copies would land in the same block.  The occurrence number ``_occ`` runs
1..c over the c rows that share a key.

The numbering never sends a key's rows through one task: identical rows are
first collapsed by an aggregate with map-side combining, so a group of
copies holding a third of the table arrives as one row with a count.  When
equal keys are promised to be exact copies, keys are counted on their own
first: rows of a key that occurs once stay where they are, and only rows of
repeated keys are collapsed.  The count is then expanded again.  Small counts are exploded in place; counts
above ``chunk`` are first cut into chunks that are spread over the cluster
before each chunk is exploded, so a hot group is written by many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .distribution import cumulative_counts
from .joins import MAX_BROADCAST_ROWS, cached, join_small

OCC = "_occ"
_COPIES = "_copies"
_FIRST = "_first"
_CHUNK = "_chunk"

DEFAULT_CHUNK = 100_000
# Keys with more distinct contents than this are numbered without a
# per-key window.
DEFAULT_HOT_CONTENTS = 1_000_000
# Share of rows sampled to find hot keys.
HOT_SAMPLE_FRACTION = 0.001


def _expand(counted: DataFrame, chunk: int, most: int | None = None) -> DataFrame:
    """Turn rows with (``_first``, ``_copies``) into one row per occurrence.

    ``most`` is the largest ``_copies``, where it is known.
    """
    cols = [c for c in counted.columns if c not in (_COPIES, _FIRST)]
    last = F.col(_FIRST) + F.col(_COPIES) - 1
    small = (counted.where(F.col(_COPIES) <= chunk)
             .select(*cols, F.explode(F.sequence(F.col(_FIRST), last)).alias(OCC)))
    if most is not None and most <= chunk:
        return small
    big = (counted.where(F.col(_COPIES) > chunk)
           .select(*cols, _FIRST, _COPIES,
                   F.explode(F.sequence(F.lit(0).cast("long"),
                                        F.floor((F.col(_COPIES) - 1) / chunk))).alias(_CHUNK))
           .repartition(_CHUNK, *cols[:1])
           .select(*cols, F.explode(F.sequence(
               F.col(_FIRST) + F.col(_CHUNK) * chunk,
               F.least(last, F.col(_FIRST) + (F.col(_CHUNK) + 1) * chunk - 1))).alias(OCC)))
    return small.unionByName(big)


def with_occurrence(df: DataFrame, key_cols: Sequence[str], *,
                    copies_share_key: bool = True,
                    chunk: int = DEFAULT_CHUNK,
                    hot_contents: int = DEFAULT_HOT_CONTENTS,
                    hot_sample_fraction: float = HOT_SAMPLE_FRACTION,
                    max_repeated: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``_occ``: the 1-based occurrence of each row among rows of its key.

    ``copies_share_key`` states that rows with equal keys are exact copies
    (a promise of landed re-deliveries).  Then only the keys are shuffled,
    and the rows of repeated ones; beyond ``max_repeated`` repeated keys all
    rows are collapsed by key, with the same result.  Otherwise distinct contents of one key are numbered in
    content order over the collapsed rows (see :func:`_number_contents`), so
    the numbering is still a function of the data alone.
    """
    cols = df.columns
    if copies_share_key:
        return _number_copies(df, key_cols, chunk, max_repeated)
    once, shared, _ = _split_by_key(df, key_cols, max_repeated)
    if shared is None:
        return once
    # Numbers are grouped by their text, which tells 0.0 from -0.0.
    floats = [f.name for f in df.schema if re.search("float|double", f.dataType.simpleString())]
    exact = {f"_exact_{i}": F.col(c).cast("string") for i, c in enumerate(floats)}
    counted = (shared.withColumns(exact).groupBy(*[c for c in cols if c not in floats], *exact)
               .agg(F.count(F.lit(1)).alias(_COPIES), *[F.first(c).alias(c) for c in floats])
               .select(*cols, *exact, _COPIES))
    sample = shared.select(*key_cols).sample(fraction=hot_sample_fraction, seed=17)
    counted = _number_contents(counted, key_cols, [c for c in (*cols, *exact) if c not in key_cols],
                               hot_contents, sample, hot_sample_fraction)
    numbered = _expand(counted.drop(*exact), chunk)
    return once.unionByName(numbered) if once is not None else numbered


def _split_by_key(df: DataFrame, key_cols: Sequence[str],
                  max_repeated: int) -> tuple[DataFrame | None, DataFrame | None, int]:
    """Rows that are alone with their key, numbered 1, all others, and the
    largest number of rows with one key.

    Only keys are shuffled to find out.  Beyond ``max_repeated`` repeated keys
    every row counts as one of the others.
    """
    names = {c: f"_repeated_{i}" for i, c in enumerate(key_cols)}
    repeated = cached(df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(_COPIES)).where(F.col(_COPIES) > 1)
                      .select(*[F.col(c).alias(name) for c, name in names.items()], _COPIES))
    n_repeated, most = repeated.agg(F.count(F.lit(1)), F.max(_COPIES)).first()
    repeated = repeated.drop(_COPIES)
    once = df.withColumn(OCC, F.lit(1).cast("long"))
    if not n_repeated:
        return once, None, 1
    if n_repeated > max_repeated:
        return None, df, most
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(name)) for c, name in names.items()])
    return (once.join(F.broadcast(repeated), same, "left_anti"),
            df.join(F.broadcast(repeated), same, "left_semi"), most)


def _number_copies(df: DataFrame, key_cols: Sequence[str], chunk: int, max_repeated: int) -> DataFrame:
    """Number rows whose equal keys mean equal rows."""
    once, copies, most = _split_by_key(df, key_cols, max_repeated)
    if copies is None:
        return once
    # One row per key with its copy count; the other columns are taken from
    # the key's first row, so no value is normalised by being a grouping key.
    others = [c for c in df.columns if c not in key_cols]
    counted = (copies.groupBy(*key_cols)
               .agg(F.count(F.lit(1)).alias(_COPIES), *[F.first(c).alias(c) for c in others])
               .select(*df.columns, _COPIES)
               .withColumn(_FIRST, F.lit(1).cast("long")))
    numbered = _expand(counted, chunk, most)
    return once.unionByName(numbered) if once is not None else numbered


def _number_contents(counted: DataFrame, key_cols: Sequence[str], others: Sequence[str],
                     hot_contents: int, sample: DataFrame, fraction: float) -> DataFrame:
    """Add ``_first``, the first occurrence number of each distinct content
    of a key, contents taken in ascending order (nulls first).

    Keys are numbered by a window per key, except hot keys: those whose
    row count, estimated from a row sample, exceeds ``hot_contents``.
    Their contents are numbered by exact cumulative counts over a range
    partitioning of (key, content), so no key is gathered in one task.  The
    sample only decides which way a key is numbered; both ways give the
    same numbers.
    """
    hot = cached(sample.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") / F.lit(fraction) > hot_contents)
                 .select(*key_cols).withColumn("_hot", F.lit(True)))
    w = (Window.partitionBy(*key_cols)
         .orderBy(*[F.col(c).asc_nulls_first() for c in others])
         .rowsBetween(Window.unboundedPreceding, -1))

    def by_window(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _FIRST, F.coalesce(F.sum(_COPIES).over(w), F.lit(0)).cast("long") + 1)

    if hot.count() == 0:
        return by_window(counted)
    flagged = join_small(counted, hot, key_cols, how="left")
    normal = by_window(flagged.where(F.col("_hot").isNull()).drop("_hot"))
    hot_rows = (flagged.where(F.col("_hot")).drop("_hot")
                .withColumn("_content", F.struct(*[F.col(c) for c in others])))
    cum = cumulative_counts(hot_rows, "_content", _COPIES, [], within=key_cols)
    hot_numbered = (cum.withColumn(_FIRST, (F.col("cum_all") - F.col(_COPIES) + 1).cast("long"))
                    .drop("_content", "cum_all", "cum_group", "at_all"))
    return normal.unionByName(hot_numbered.select(*normal.columns))


def occurrence_suffix():
    """The occurrence as an optional hash part: only repeats (> 1) add it."""
    return [F.when(F.col(OCC) > 1, F.col(OCC))]
