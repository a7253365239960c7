"""Distribution distances, quantiles and model comparisons against brute force."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from blocksample.functions.stats import dkw_bound_value
from blocksample.operators import models as M
from blocksample.operators.distribution import cdf_gaps, quantiles_by_group
from blocksample.plans import classifiers, records


def _brute_gap(block, whole):
    xs = sorted(set(whole))
    b, w = np.sort(block), np.sort(whole)
    return max(abs(np.searchsorted(b, x, "right") / len(b) - np.searchsorted(w, x, "right") / len(w))
               for x in xs)


def test_cdf_gap_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(3), float(rng.randrange(40))) for _ in range(600)]
    rows += [(2, 100.0)] * 30   # a tied value concentrated in one group
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.n, r.gap) for r in cdf_gaps(df, "v", "g").collect()}
    whole = [v for _, v in rows]
    for g in range(3):
        mine = [v for gg, v in rows if gg == g]
        assert got[g][0] == len(mine)
        assert math.isclose(got[g][1], _brute_gap(mine, whole), abs_tol=1e-12)


def test_contiguous_slices_fail_the_bound_random_blocks_pass(spark):
    n = 4000
    df = spark.range(n).select((F.col("id") * 7919 % n).cast("double").alias("v"), "id")
    sliced = df.select("v", (F.col("v") / (n / 4)).cast("int").alias("g"))
    gaps = cdf_gaps(sliced, "v", "g").collect()
    assert all(r.gap > dkw_bound_value(r.n) for r in gaps)
    hashed = df.select("v", F.pmod(F.xxhash64("id"), F.lit(4)).cast("int").alias("g"))
    assert all(r.gap <= dkw_bound_value(r.n) for r in cdf_gaps(hashed, "v", "g").collect())


def test_quantiles_are_exact_order_statistics(spark):
    rng = random.Random(9)
    vals = [rng.random() for _ in range(501)]
    df = spark.createDataFrame([(0, v) for v in vals], "g int, v double")
    got = {r.q: r.value for r in quantiles_by_group(df, "v", "g", [0.01, 0.5, 0.99]).collect()}
    s = sorted(vals)
    for q in (0.01, 0.5, 0.99):
        assert got[q] == s[max(1, math.ceil(q * len(s))) - 1]


def test_accuracy_counts_label_equal_prediction(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (1.0, 0.0), (2.0, 2.0)], "label double, prediction double")
    assert M.correct_predictions(df).count() == 3
    assert df.agg(M.accuracy_col()).first()[0] == 0.75


def test_split_is_disjoint_and_block_holds_no_test_row(spark, medium):
    train, test = classifiers.record_sides(spark, medium, 100, 42)
    assert train.join(test, "rec_id", "left_semi").count() == 0
    n_test = test.count()
    n = records.records(spark, medium).where("label is not null").count()
    assert 0.05 * n < n_test < 0.15 * n


def test_tree_beats_majority_and_block_is_close(spark, medium):
    out = {r.scope: r for r in classifiers.compare_tree_whole_vs_block(spark, medium, k=4).collect()}
    whole, block = out["whole"], out["block"]
    assert whole.n_test == block.n_test
    labels = records.records(spark, medium).where("label is not null").groupBy("label").count().collect()
    majority = max(r["count"] for r in labels) / sum(r["count"] for r in labels)
    assert whole.accuracy > majority + 0.05
    assert block.n_train < whole.n_train
    assert abs(block.accuracy - whole.accuracy) < 0.1


def test_block_is_cut_from_the_kept_training_rows(spark, monkeypatch):
    rows = spark.range(40).select((F.col("id") % 2).cast("double").alias("label"),
                                  F.array(F.col("id").cast("double")).alias("features"),
                                  (F.col("id") % 4).cast("int").alias("block_id"))
    plans = []

    def compare(train, block, test, algorithms, seed):
        train.persist()
        plans.append(block._jdf.queryExecution().withCachedData().toString())
        train.unpersist()
        return []

    monkeypatch.setattr(M, "compare_whole_vs_block", compare)
    classifiers._compare(spark, rows, rows, 4, 1, ["logistic_regression"], 1)
    assert "InMemoryRelation" in plans[0]
