"""Rules, drift, tuning and line-block jobs against brute force and their laws."""

import bisect
import itertools
import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from blocksample.operators.identity import with_occurrence
from blocksample.operators.itemsets import transactions
from blocksample.plans import baskets, blocksets, classifiers, records
from blocksample.session import new_work_path
from blocksample.sources.blockstore import read_blocks
from blocksample.sources.tables import read_table


def test_rules_match_brute_force(spark, small):
    share, least = 0.05, 0.3
    sets = [frozenset(r["items"]) for r in transactions(baskets.basket_lines(spark, small)).collect()]
    single = Counter(i for s in sets for i in s)
    pairs = Counter(p for s in sets for p in itertools.permutations(s, 2))
    n = len(sets)
    expected = {((a,), b): (c, c / single[a], c / single[a] / (single[b] / n)) for (a, b), c in pairs.items()
                if c >= Fraction(str(share)) * n and c >= Fraction(str(least)) * single[a]}
    rules = baskets.association_rules(spark, small, share, least).collect()
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], r["lift"]) for r in rules}
    assert len(got) == len(rules)
    assert {k: pytest.approx(v) for k, v in expected.items()} == {k: v for k, v in got.items() if len(k[0]) == 1}
    for (before, after), (support, confidence, _) in got.items():
        assert support == sum(1 for s in sets if {*before, after} <= s)
        assert confidence == pytest.approx(support / sum(1 for s in sets if set(before) <= s))


def test_drift_matches_brute_force(spark, small):
    rows = records.tag_batches(records.records(spark, small)).select("batch_id", "features").collect()
    values = defaultdict(list)
    for r in rows:
        if r["features"] is not None and len(r["features"]) == 28:
            for i in (0, 27):
                if r["features"][i] is not None and not math.isnan(r["features"][i]):
                    values[i, r["batch_id"]].append(r["features"][i])
    expected = {}
    for i in (0, 27):
        batches = sorted(b for f, b in values if f == i)
        for before, b in zip(batches, batches[1:]):
            x, y = sorted(values[i, b]), sorted(values[i, before])
            gap = max(abs(bisect.bisect(x, v) / len(x) - bisect.bisect(y, v) / len(y)) for v in x + y)
            expected[i, b] = (len(x), len(y), gap)
    got = {(r["feature"], r["batch_id"]): (r["n"], r["n_before"], r["gap"])
           for r in records.batch_drift_report(spark, small).where("feature in (0, 27)").collect()}
    assert got == {k: pytest.approx(v) for k, v in expected.items()}


def test_line_blocks_hold_every_valid_line(spark, small):
    root = new_work_path(spark, "line-blocks")
    lines = read_table(spark, small, "collision_csv")
    rows = blocksets.build_line_blocks(lines, root, k=5)
    bad = spark.read.parquet(root + "_quarantine")
    key = ["src_file", "line_no"]
    assert rows.select(*key).unionByName(bad.select(*key)).exceptAll(lines.select(*key)).count() == 0
    assert rows.count() + bad.count() == lines.count()
    assert bad.where("reason is null").count() == 0
    assert read_blocks(spark, root, [3]).count() == rows.where("block_id = 3").count() > 0
    with pytest.raises(Exception, match="(?i)exist"):
        blocksets.build_line_blocks(lines, root, k=5)


def test_tuning_chooses_one_depth(spark, small):
    rows = classifiers.tune_tree_on_block(spark, small, k=3).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(rows) == 5 and len(chosen) == 1
    assert chosen[0]["block_accuracy"] == max(r["block_accuracy"] for r in rows)
    assert [r["test_accuracy"] is not None for r in rows] == [r["chosen"] for r in rows]


def test_votes_start_with_the_first_tree(spark, small):
    rows = classifiers.compare_block_ensemble(spark, small, k=4, m=3).orderBy("step").collect()
    assert len({r["block_id"] for r in rows}) == 3
    assert rows[0]["vote_accuracy"] == rows[0]["tree_accuracy"]
    # Between two trees a tie goes to the smaller label; three have a majority.
    df = spark.createDataFrame([(1.0, 0.0, 1.0, 1.0), (1.0, 0.0, None, 0.0), (None, None, None, None)],
                               "a double, b double, c double, vote double")
    assert df.where(~classifiers._majority(["a", "b", "c"]).eqNullSafe(F.col("vote"))).count() == 0


def test_stages_train_on_earlier_batches_only(spark, small):
    rows = classifiers.accuracy_over_time_whole_vs_block(spark, small, k=3).orderBy("stage").collect()
    for scope in ("whole", "block"):
        sizes = [r["n_train"] for r in rows if r["scope"] == scope]
        assert sizes == sorted(sizes)
    whole = [r for r in rows if r["scope"] == "whole"]
    assert all(b["n_train"] == a["n_train"] + a["n_test"] for a, b in zip(whole, whole[1:]))


def test_copies_are_numbered_alike_with_many_repeated_keys(spark):
    df = spark.range(300).select(F.when(F.col("id") % 50 > 0, F.col("id") % 120).alias("k")).withColumn("v", F.col("k"))
    few = sorted(map(repr, with_occurrence(df, ["k"]).collect()))
    many = sorted(map(repr, with_occurrence(df, ["k"], max_repeated=0).collect()))
    assert few == many and len(few) == 300
