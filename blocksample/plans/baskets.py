"""Itemset jobs over shopping-basket lines (``basket_lines``) and candidate
itemsets (``candidate_sets``), plus baskets derived from order lines.

A basket (transaction) is a valid line read as a set of items; repeated
lines are separate baskets.  Candidates that list the same set (in any order
or with repeats) share one count, so no set is counted twice.
"""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import pick_ids
from ..operators.blocks import BLOCK_ID, assign_blocks
from ..operators.itemsets import (containment_pairs, distinct_sets, format_itemset,
                                  parse_baskets, set_support, support_threshold, transactions)
from ..session import work_dir
from ..sources.tables import read_table

LINE_KEY = ["src_file", "line_no"]
SEED = 42
LOG = logging.getLogger(__name__)


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_lines")


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_sets")


def parse_basket_lines(spark, data_dir) -> DataFrame:
    """Every basket line: valid flag and its distinct items."""
    return parse_baskets(basket_lines(spark, data_dir))


def invalid_basket_count(spark, data_dir) -> int:
    """Number of basket lines that are not baskets (blank or junk)."""
    return parse_basket_lines(spark, data_dir).where(~F.col("valid")).count()


def support_of_candidates(tx: DataFrame, cands: DataFrame) -> DataFrame:
    """(cand_id, itemset, support) for every candidate, zeros included."""
    sets = distinct_sets(cands)
    support = set_support(tx, sets.select("set").distinct())
    return (sets.join(support, "set", "left")
            .join(cands.select("cand_id", "items"), "cand_id")
            .select("cand_id", format_itemset("items").alias("itemset"),
                    F.coalesce("support", F.lit(0)).cast("long").alias("support")))


def itemset_support(spark, data_dir, report_invalid: bool = True) -> DataFrame:
    """Baskets containing each candidate itemset, zero counts included.
    Logs the number of invalid basket lines."""
    if report_invalid:
        LOG.warning("invalid basket lines: %d", invalid_basket_count(spark, data_dir))
    return support_of_candidates(transactions(basket_lines(spark, data_dir)),
                                 candidates(spark, data_dir))


def itemset_containment(spark, data_dir) -> DataFrame:
    """(items, src_file, line_no) for each distinct candidate set and every
    basket holding all of its items; the empty set matches every basket."""
    tx = transactions(basket_lines(spark, data_dir))
    sets = distinct_sets(candidates(spark, data_dir)).select("set").distinct()
    pairs = containment_pairs(tx, sets)
    if sets.where(F.size("set") == 0).limit(1).count() > 0:
        pairs = pairs.unionByName(tx.select(F.array().cast("array<int>").alias("set"), *LINE_KEY))
    return pairs.select(F.col("set").alias("items"), *LINE_KEY)


def blocked_transactions(spark, data_dir, k: int, seed: int) -> DataFrame:
    tx = transactions(basket_lines(spark, data_dir))
    return assign_blocks(tx, k, seed, LINE_KEY, unique_key=True)


def block_itemset_support(spark, data_dir, k: int = 10, seed: int = SEED) -> DataFrame:
    """Support of every candidate inside every block, plus the block size."""
    tx = blocked_transactions(spark, data_dir, k, seed)
    cands = candidates(spark, data_dir)
    sets = distinct_sets(cands)
    support = set_support(tx, sets.select("set").distinct(), by=[BLOCK_ID])
    sizes = tx.groupBy(BLOCK_ID).agg(F.count(F.lit(1)).alias("block_size"))
    grid = sets.select("cand_id", "set", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias(BLOCK_ID))
    return (grid.join(support, ["set", BLOCK_ID], "left")
            .join(F.broadcast(sizes), BLOCK_ID, "left")
            .select(BLOCK_ID, "cand_id",
                    F.coalesce("support", F.lit(0)).cast("long").alias("support"),
                    F.coalesce("block_size", F.lit(0)).cast("long").alias("block_size")))


def estimate_itemset_support_from_block(spark, data_dir, k: int = 10, seed: int = SEED,
                                        pick_seed: int = SEED) -> DataFrame:
    """Each candidate's support in one random block, scaled by K."""
    tx = blocked_transactions(spark, data_dir, k, seed)
    block = tx.where(F.col(BLOCK_ID) == pick_ids(k, 1, pick_seed)[0])
    s = support_of_candidates(block, candidates(spark, data_dir))
    return s.select("cand_id", F.col("support").alias("seen"),
                    (F.col("support") * k).cast("long").alias("estimate"))


def frequent_itemsets_of(tx: DataFrame, min_share: float) -> DataFrame:
    """(items ascending, size, support) of every itemset held by at least
    ceil(min_share * baskets) baskets, mined with MLlib's distributed
    FP-growth."""
    threshold = support_threshold(tx.count(), min_share)
    model = FPGrowth(itemsCol="items", minSupport=threshold, minConfidence=1.0).fit(tx)
    fi = model.freqItemsets
    return fi.select(F.array_sort("items").alias("items"),
                     F.size("items").cast("int").alias("size"),
                     F.col("freq").cast("long").alias("support"))


def frequent_itemsets(spark, data_dir, min_share: float = 0.01) -> DataFrame:
    """Every itemset contained in at least the given share of baskets."""
    tx = transactions(basket_lines(spark, data_dir)).select("items")
    return frequent_itemsets_of(tx, min_share)


def association_rules(spark, data_dir, min_share: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """Rules from an itemset to one further item, both together held by at
    least ``min_share`` of the baskets: joint support, confidence and lift."""
    tx = transactions(basket_lines(spark, data_dir)).select("items")
    n = tx.count()
    work_dir(spark)
    frequent = frequent_itemsets_of(tx, min_share).checkpoint()
    rules = (frequent.where(F.col("size") > 1)
             .select("items", "support", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_except("items", F.array("consequent"))))
    before = frequent.select(F.col("items").alias("antecedent"), F.col("support").alias("_before"))
    single = frequent.where(F.col("size") == 1).select(
        F.get("items", F.lit(0)).alias("consequent"), F.col("support").alias("_single"))
    confident = F.col("support") >= F.lit(Decimal(str(min_confidence))) * F.col("_before").cast("decimal(20,0)")
    confidence = F.col("support") / F.col("_before")
    return (rules.join(before, "antecedent").join(single, "consequent").where(confident)
            .select("antecedent", "consequent", "support", confidence.alias("confidence"),
                    (confidence / (F.col("_single") / F.lit(n))).alias("lift")))


def frequent_itemsets_from_block(spark, data_dir, k: int = 100, seed: int = SEED,
                                 pick_seed: int = SEED, min_share: float = 0.01) -> DataFrame:
    """Frequent itemsets of one random block, with their share of it."""
    tx = blocked_transactions(spark, data_dir, k, seed)
    block = tx.where(F.col(BLOCK_ID) == pick_ids(k, 1, pick_seed)[0]).select("items").cache()
    m = block.count()
    if m == 0:
        return spark.createDataFrame([], "items array<int>, size int, share double")
    fi = frequent_itemsets_of(block, min_share)
    return fi.select("items", "size", (F.col("support") / F.lit(m)).alias("share"))


# Candidate itemsets counted over order baskets: {1,2}, {2,3} and {1,99}.
ORDER_BASKET_CANDIDATES = [[1, 2], [2, 3], [1, 99]]
# Items of an order basket are part numbers modulo this value.
ORDER_ITEM_MODULUS = 20


def order_part_baskets_support(spark, data_dir) -> DataFrame:
    """Support of fixed candidates over order baskets, each order's items
    being its distinct part numbers modulo 20."""
    lines = read_table(spark, data_dir, "lineitem")
    baskets = (lines.groupBy("l_orderkey")
               .agg(F.collect_set(F.pmod("l_partkey", F.lit(ORDER_ITEM_MODULUS)).cast("int"))
                    .alias("items")))
    counts = baskets.agg(*[
        F.count_if(F.size(F.array_except(F.array(*[F.lit(i) for i in c]), F.col("items"))) == 0)
        .alias(f"c{j}") for j, c in enumerate(ORDER_BASKET_CANDIDATES)])
    labels = F.array(*[F.struct(F.lit("{" + ",".join(map(str, c)) + "}").alias("itemset"),
                                F.col(f"c{j}").alias("support"))
                       for j, c in enumerate(ORDER_BASKET_CANDIDATES)])
    return counts.select(F.explode(labels).alias("r")).select("r.itemset", "r.support")
