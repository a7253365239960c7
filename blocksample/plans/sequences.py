"""What customers buy one after another.

A customer's history lists the sets of brands bought at each order date, in date
order.  Histories are mined for sequences of brand sets that many of them hold.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.itemsets import support_threshold
from ..operators.joins import join_small
from ..sources.tables import read_table


def brand_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``history`` per customer with orders: distinct brands by order date.

    Lines without customer, date or brand are left out.  A history is bounded by
    the number of dates times the number of brands, however many lines it is
    made from: repeated brands go before rows of a customer meet.
    """
    brands = read_table(spark, data_dir, "part").where("p_brand is not null").select(
        F.col("p_partkey").alias("l_partkey"), "p_brand")
    bought = join_small(read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey"), brands, "l_partkey")
    orders = (read_table(spark, data_dir, "orders").where("o_custkey is not null and o_orderdate is not null")
              .select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderdate"))
    by_date = (bought.select("l_orderkey", "p_brand").distinct().join(orders, "l_orderkey")
               .groupBy("o_custkey", "o_orderdate").agg(F.collect_set("p_brand").alias("brands")))
    return (by_date.groupBy("o_custkey").agg(F.sort_array(F.collect_list(F.struct("o_orderdate", "brands"))).alias("dated"))
            .select("o_custkey", F.col("dated.brands").alias("history")))


def frequent_sequences(histories: DataFrame, min_share: float) -> DataFrame:
    """Every sequence of item sets held by at least ``min_share`` of the histories.

    A history holds a pattern if the pattern's sets are, in order, subsets of
    different sets of the history.  Mined with MLlib's distributed PrefixSpan,
    without a limit on the length of patterns.
    """
    histories = histories.select("history").persist()
    miner = PrefixSpan(minSupport=support_threshold(histories.count(), min_share), maxPatternLength=(1 << 31) - 1,
                       sequenceCol="history")
    found = miner.findFrequentSequentialPatterns(histories)
    return found.select(F.transform("sequence", lambda s: F.array_sort(s)).alias("pattern"),
                        F.size(F.flatten("sequence")).alias("n_items"), F.col("freq").alias("support"))


def brand_sequences(spark: SparkSession, data_dir: str, min_share: float = 0.3) -> DataFrame:
    """Brand sequences shared by at least ``min_share`` of the customers with orders."""
    return frequent_sequences(brand_histories(spark, data_dir), min_share)
