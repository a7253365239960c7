"""Relations inside blocks, gaps between medians and sequences of purchases."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from blocksample.operators.estimates import median_gaps
from blocksample.operators.joint import joint_distances
from blocksample.plans import records, sequences


def _correlated(rows, seed):
    """Made-up rows (block, features, label): three related features and a constant."""
    rng = random.Random(seed)
    out = []
    for i in range(rows):
        x = rng.gauss(0, 1)
        out.append((i % 4, [x, x + rng.gauss(0, 0.5), rng.random(), 7.0], float(x > 0)))
    return out


SCHEMA = "block_id int, features array<double>, label double"


def test_shuffled_columns_fail_though_histograms_stay(spark):
    rows = _correlated(4000, 1)
    good = joint_distances(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert len(good) == 4 and all(r.n == 1000 and r.within and 0.3 < r.distance < 2 for r in good)
    mine = [r for r in rows if r[0] == 2]
    columns = [list(c) for c in zip(*[[*r[1], r[2]] for r in mine])]
    for c in columns:
        random.Random(len(c) + int(1000 * c[0])).shuffle(c)
    broken = [r for r in rows if r[0] != 2] + [(2, list(v[:4]), v[4]) for v in zip(*columns)]
    assert {r.block_id: r.within for r in joint_distances(spark.createDataFrame(broken, SCHEMA), 4).collect()}[2] is False


def test_joint_distance_of_odd_tables(spark):
    assert joint_distances(spark.createDataFrame([], SCHEMA), 4).count() == 0
    alone = joint_distances(spark.createDataFrame([(1, [1.0, 2.0], 0.0)] * 3, SCHEMA), 2).collect()
    assert [(r.block_id, r.n, r.distance, r.within) for r in alone] == [(1, 3, None, None)]


def _order_value(values, share):
    values = sorted(values)
    return values[min(len(values), max(1, math.ceil(share * len(values)))) - 1]


def test_median_gap_intervals_hold_the_gap(spark, medium):
    rows = (records.records(spark, medium).where("label in (0.0, 1.0) and size(features) = 28")
            .select("label", "features").collect())
    sides = {(f, label): [r.features[f] for r in rows if r.label == label and r.features[f] is not None
                          and not math.isnan(r.features[f])] for f in range(28) for label in (0.0, 1.0)}
    hits = 0
    for seed in (1, 2, 3):
        found = records.estimate_median_gaps(spark, medium, pick_seed=seed).collect()
        assert [r.feature for r in sorted(found)] == list(range(28))
        for r in found:
            signal, background = sides[r.feature, 1.0], sides[r.feature, 0.0]
            e = 3 / math.sqrt(min(r.n_signal, r.n_background))
            assert r.low <= r.estimate <= r.high
            assert r.low >= _order_value(signal, 0.5 - e) - _order_value(background, 0.5 + e)
            assert r.high <= _order_value(signal, 0.5 + e) - _order_value(background, 0.5 - e)
            hits += r.low <= _order_value(signal, 0.5) - _order_value(background, 0.5) <= r.high
    assert hits >= 0.88 * 3 * 28


def test_median_gaps_of_all_or_few_rows(spark):
    rows = [(1.0, [float(i), None]) for i in range(9)] + [(0.0, [-1.0, math.nan]), (None, [5.0, 5.0]), (1.0, [3.0])]
    sample = spark.createDataFrame(rows, "label double, features array<double>")
    assert [tuple(r) for r in median_gaps(sample, 1.0, 2).orderBy("feature").collect()] == [
        (0, 9, 1, 5.0, 5.0, 5.0), (1, 0, 0, None, None, None)]
    part = median_gaps(sample, 0.1, 2).where("feature = 0").first()
    assert part.low < part.estimate == 5.0 < part.high


def _holds(history, pattern):
    place = 0
    for wanted in pattern:
        while place < len(history) and not wanted <= history[place]:
            place += 1
        if place == len(history):
            return False
        place += 1
    return True


@pytest.mark.parametrize("share", [0.2, 0.5])
def test_sequences_equal_brute_force(spark, share):
    rng = random.Random(5)
    histories = [[set(rng.sample("abc\u00e9", rng.randint(1, 3))) for _ in range(rng.randint(1, 3))] for _ in range(20)]
    table = spark.createDataFrame([([sorted(s) for s in h],) for h in histories], "history array<array<string>>")
    found = {tuple(map(tuple, r.pattern)): (r.n_items, r.support)
             for r in sequences.frequent_sequences(table, share).collect()}
    sets = [c for n in (1, 2, 3) for c in itertools.combinations("abc\u00e9", n)]
    wanted = {}
    for pattern in (p for n in (1, 2, 3) for p in itertools.product(sets, repeat=n)):
        support = sum(_holds(h, [set(s) for s in pattern]) for h in histories)
        if support >= share * len(histories):
            wanted[pattern] = (sum(map(len, pattern)), support)
    assert found == wanted


def test_histories_list_brands_by_date(spark, tmp_path):
    # Made-up orders: two on one date, repeated lines, and rows without customer, date or brand.
    tables = {
        "part": ([(1, "B"), (2, "A"), (3, None)], "p_partkey long, p_brand string"),
        "orders": ([(1, 7, "2026-01-02"), (2, 7, "2026-01-01"), (3, 7, "2026-01-02"), (4, None, "2026-01-01"), (5, 8, None)],
                   "o_orderkey long, o_custkey long, o_orderdate string"),
        "lineitem": ([(1, 1), (1, 1), (2, 1), (3, 2), (3, 3), (4, 1), (5, 1), (2, None)], "l_orderkey long, l_partkey long")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = sequences.brand_histories(spark, str(tmp_path)).collect()
    assert [(r.o_custkey, [sorted(s) for s in r.history]) for r in found] == [(7, [["B"], ["A", "B"]])]
    empty = spark.createDataFrame([], "history array<array<string>>")
    assert sequences.frequent_sequences(empty, 0.3).count() == 0
