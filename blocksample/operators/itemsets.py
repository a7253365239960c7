"""Itemset containment and support counting.

A candidate is contained in a basket when every item of the candidate is in
the basket.  Each candidate is joined with the baskets that hold its rarest
item, and only those are tested for the other items.  Baskets are never
regrouped, and no candidate x basket product is formed.  The candidate side
is broadcast when its size is checked to be small; otherwise adaptive
execution splits skewed items.  The empty candidate matches every basket and
is handled without any join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parsing as P
from .joins import join_small

TX_KEY = ["src_file", "line_no"]


def support_threshold(n: int, min_share: float) -> float:
    """Minimum support for MLlib's miners that keeps what at least ceil(share * n)
    of n rows hold.  It lies half a row below that, so rounding cannot move it."""
    n = max(1, n)
    return (max(1, math.ceil(Fraction(str(min_share)) * n)) - 0.5) / n


def parse_baskets(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """(src_file, line_no, valid, items): items are the distinct integers of a
    valid line in first-appearance order, null for an invalid line.

    A line is valid when, after dropping one trailing CR and trailing empty
    cells, at least one cell remains and every cell (trimmed) is a 32-bit
    integer.
    """
    cells = P.cells(F.col(value_col), drop_trailing_empty=True)
    items = P.int_items(cells)
    nonblank = P.trim_ws(P.drop_trailing_cr(F.col(value_col))) != ""
    valid = nonblank & F.forall(items, lambda x: x.isNotNull())
    return lines.select(*TX_KEY, valid.alias("valid"),
                        F.when(valid, F.array_distinct(items)).alias("items"))


def transactions(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Valid baskets only: (src_file, line_no, items)."""
    return parse_baskets(lines, value_col).where("valid").drop("valid")


def distinct_sets(candidates: DataFrame, id_col: str = "cand_id",
                  items_col: str = "items") -> DataFrame:
    """Map every candidate to its item set: (cand_id, set) with the set sorted
    and de-duplicated, so [2, 1] and [1, 2, 2] share one set."""
    return candidates.select(id_col, F.array_sort(F.array_distinct(F.col(items_col))).alias("set"))


def containment_pairs(tx: DataFrame, sets: DataFrame, tx_key: Sequence[str] = TX_KEY,
                      by: Sequence[str] = ()) -> DataFrame:
    """(set, *by, *tx_key) for every non-empty set and basket holding all of
    its items.  ``sets`` has one row per distinct set (column ``set``);
    ``by`` columns of ``tx`` (such as a block id) are carried along."""
    tx_key, by = list(tx_key), list(by)
    held = (tx.select(F.explode("items").alias("item"))
            .groupBy("item").agg(F.count(F.lit(1)).alias("_n")))
    rarest = (sets.where(F.size("set") > 0).select("set", F.explode("set").alias("item"))
              .join(held, "item", "left")
              .groupBy("set").agg(F.min_by("item", F.coalesce("_n", F.lit(0))).alias("item")))
    baskets = tx.select(*tx_key, *by, "items", F.explode("items").alias("item"))
    return (join_small(baskets, rarest, "item")
            .where(F.size(F.array_except("set", "items")) == 0).select("set", *by, *tx_key))


def set_support(tx: DataFrame, sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(set, *by, support): baskets containing each distinct set.

    Sets contained in no basket are absent; callers left-join from their
    candidate list so that those get 0.  The empty set's support is the
    basket count (per ``by`` group).
    """
    by = list(by)
    pairs = containment_pairs(tx, sets, by=by)
    counted = pairs.groupBy("set", *by).agg(F.count(F.lit(1)).alias("support"))
    if sets.where(F.size("set") == 0).limit(1).count() > 0:
        totals = (tx.groupBy(*by) if by else tx.groupBy()).agg(F.count(F.lit(1)).alias("support"))
        empty = totals.select(F.array().cast("array<int>").alias("set"), *by, "support")
        counted = counted.unionByName(empty)
    return counted


def format_itemset(items: str = "items"):
    """'{a,b,...}' with items in the given order ('{}' when empty)."""
    return F.concat(F.lit("{"), F.array_join(F.col(items).cast("array<string>"), ","), F.lit("}"))
