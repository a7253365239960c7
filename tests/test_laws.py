"""Laws of the jobs whose results have no single exact SQL statement."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from blocksample.functions.stats import chi2_sf
from blocksample.operators.itemsets import transactions
from blocksample.plans import baskets, classifiers, records


def test_positions_are_a_batch_ordered_numbering(spark, small):
    rows = records.record_block_positions(spark, small, k=4).collect()
    by_block = {}
    for r in rows:
        by_block.setdefault(r.block_id, []).append((r.pos, r.batch_id))
    assert sum(len(v) for v in by_block.values()) == len(rows)
    for items in by_block.values():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        batches = [b for _, b in items]
        assert batches == sorted(batches)


def test_uniformity_statistic_matches_brute_force(spark, small):
    k = 6
    out = {r.batch_id: r for r in records.record_block_size_uniformity(spark, small, k=k).collect()}
    blocks = records._blocked_batches(spark, small, k, records.SEED).collect()
    for batch in [None] + sorted({b.batch_id for b in blocks})[:5]:
        obs = np.zeros(k)
        for b in blocks:
            if batch is None or b.batch_id == batch:
                obs[b.block_id] += 1
        n = obs.sum()
        chi2 = float(((obs - n / k) ** 2 / (n / k)).sum())
        assert math.isclose(out[batch].chi2, chi2, rel_tol=1e-9)
        assert math.isclose(out[batch].p_value, chi2_sf(chi2, k - 1), rel_tol=1e-9)
        assert out[batch].n_rows == n and out[batch].dof == k - 1


def test_quantiles_from_a_block_meet_the_rank_bound(spark, medium):
    q = records.approx_feature_quantiles(spark, medium, k=10).collect()
    assert len(q) == 28 * 5
    whole = spark.read.parquet(f"{medium}/collision_records.parquet").where(F.size("features") == 28)
    vals = np.array([r[0] for r in whole.select("features").collect()], dtype=float)
    block_n = records._one_block(spark, medium, 10, records.SEED, records.SEED,
                                 ["rec_id", "features"])[0].count()
    eps = math.sqrt(math.log(2 / 0.001) / (2 * block_n)) + 1 / block_n
    for r in q:
        col = vals[:, r.feature]
        col = col[~np.isnan(col)]
        # With tied values the share jumps at the value, so the bound holds
        # for the interval between the share below it and the share at it.
        assert (col < r.value).mean() <= r.q + eps
        assert (col <= r.value).mean() >= r.q - eps


def test_blocks_needed_for_mean_reaches_the_whole_mean(spark, small):
    steps = records.blocks_needed_for_mean(spark, small, k=5, target=0.0).orderBy("step").collect()
    assert [s.step for s in steps] == [1, 2, 3, 4, 5]
    assert all(a.n <= b.n for a, b in zip(steps, steps[1:]))
    whole = spark.read.parquet(f"{small}/collision_records.parquet").where(F.size("features") == 28) \
        .select(F.get("features", 0).alias("v")).where(~F.isnan("v")).agg(F.avg("v")).first()[0]
    assert math.isclose(steps[-1].estimate, whole, rel_tol=1e-9)
    stop_early = records.blocks_needed_for_mean(spark, small, k=5, target=10.0).collect()
    assert len(stop_early) == 1


def _brute_frequent(sets, min_count):
    items = sorted({i for s in sets for i in s})
    out = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            c = sum(1 for s in sets if set(combo) <= s)
            if c >= min_count:
                out[combo] = c
                found = True
        if not found:
            break
    return out


def test_frequent_itemsets_match_brute_force(spark):
    # Made-up baskets for the test.
    texts = ["1,2,3", "1,2", "2,3,4", "1,2,3,4", "5", "1,3", "2,3", "1,2,3", "x", ""]
    lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)],
                                  "src_file string, line_no long, value string")
    tx = transactions(lines)
    got = {tuple(r["items"]): r.support for r in baskets.frequent_itemsets_of(tx.select("items"), 0.25).collect()}
    sets = [set(map(int, t.split(","))) for t in texts if t and t != "x"]
    assert got == _brute_frequent(sets, math.ceil(0.25 * len(sets)))


def test_block_comparisons_share_the_test_side(spark, small):
    out = classifiers.block_model_accuracy_spread(spark, small, k=4, m=3).collect()
    assert len(out) == 4 and sum(1 for r in out if r.block_id is None) == 1
    steps = classifiers.blocks_needed_for_accuracy(spark, small, k=4, target=-1.0).orderBy("step").collect()
    assert [s.n_blocks for s in steps] == [1, 2, 4]
    assert math.isclose(steps[-1].accuracy, steps[-1].whole_accuracy)


def test_order_line_model_is_accurate(spark, small):
    out = {r.scope: r for r in classifiers.lineitem_revenue_classifier_compare(spark, small).collect()}
    assert out["whole"].n_test == out["block"].n_test
    assert out["whole"].accuracy >= 0.9
