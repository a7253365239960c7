"""Line parsing, ingest layouts and itemset small cases."""

import pytest
from pyspark.sql import functions as F

from blocksample.operators.itemsets import distinct_sets, parse_baskets, set_support, transactions
from blocksample.plans.labelled import LABEL_FIRST_CSV, LABEL_LAST_LINES, parse_lines, truncated
from blocksample.plans.terrain import feature_histogram


def _lines(spark, texts, col="line"):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)],
                                 f"src_file string, line_no long, {col} string")


def _small_layout(layout, n):
    return type(layout)(n_cells=n, label_first=layout.label_first,
                        drop_trailing_empty=layout.drop_trailing_empty,
                        clamp_label=layout.clamp_label, files=1)


def test_label_first_clamps_negative_labels_only(spark):
    layout = _small_layout(LABEL_FIRST_CSV, 3)
    good, bad = parse_lines(_lines(spark, ["-1,0.5,2", "1.0e+00,3,4", "2,5,6", " 0 , 7,8\r"]), layout)
    got = sorted((r.label, tuple(r.features)) for r in good.collect())
    assert got == [(0.0, (0.5, 2.0)), (0.0, (7.0, 8.0)), (1.0, (3.0, 4.0)), (2.0, (5.0, 6.0))]
    assert bad.count() == 0


def test_label_first_rejects_empty_cells_and_bad_widths(spark):
    layout = _small_layout(LABEL_FIRST_CSV, 3)
    # Made-up malformed lines for the test.
    texts = ["1,,3", "1,2", "1,2,3,4", "", "nan,1,2", "1,inf,2", "1,2,3,", "1,2.3.4,5", "label,f0,f1"]
    good, bad = parse_lines(_lines(spark, texts), layout)
    assert good.count() == 0
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert len(reasons) == len(texts)
    assert reasons[4] == "blank line"
    assert reasons[2].startswith("expected 3 cells")
    assert reasons[1] == "not a number in cell 2"


def test_strict_mode_fails_on_an_invalid_line(spark):
    layout = _small_layout(LABEL_FIRST_CSV, 3)
    good, _ = parse_lines(_lines(spark, ["1,2,3", "1,x,3"]), layout, strict=True)
    with pytest.raises(Exception, match="invalid line f:2"):
        good.collect()


def test_label_last_keeps_class_and_ignores_trailing_comma(spark):
    layout = _small_layout(LABEL_LAST_LINES, 3)
    good, bad = parse_lines(_lines(spark, ["2596,51,5", "7,8,-1,", "2279.0,3,9", "1,NA,2", "12a,1,1"]), layout)
    got = sorted((r.label, tuple(r.features)) for r in good.collect())
    assert got == [(-1.0, (7.0, 8.0)), (5.0, (2596.0, 51.0)), (9.0, (2279.0, 3.0))]
    assert bad.count() == 2


def test_histogram_truncates_before_grouping(spark):
    rows = spark.createDataFrame([([v],) for v in (1.2, 1.7, 2.0, -1.7)], "features array<double>")
    got = sorted(tuple(r) for r in feature_histogram(rows, 0).collect())
    assert got == [(-1, 1), (1, 2), (2, 1)]


def test_truncation_skips_nan(spark):
    df = spark.createDataFrame([(float("nan"),), (2.9,)], "v double")
    assert [r[0] for r in df.select(truncated(F.col("v"))).collect()] == [None, 2]


def test_basket_parsing(spark):
    texts = ["1,2,3", " 2, 3,", "1,2,2", "4\r", "", "x", "3.5", "-", "99999999999", "5,,6"]
    got = {r.line_no: (r.valid, r["items"]) for r in parse_baskets(_lines(spark, texts, "value")).collect()}
    assert got[1] == (True, [1, 2, 3])
    assert got[2] == (True, [2, 3])
    assert got[3] == (True, [1, 2])
    assert got[4] == (True, [4])
    for bad in (5, 6, 7, 8, 9, 10):
        assert got[bad] == (False, None)


def test_support_small_case(spark):
    tx = transactions(_lines(spark, ["1,2,3", "2,3", "1,2,2", "4"], "value"))
    cands = spark.createDataFrame([(1, [1, 2]), (2, [2, 3]), (3, [1, 4]), (4, []), (5, [2, 1])],
                                  "cand_id long, items array<int>")
    sets = distinct_sets(cands)
    support = set_support(tx, sets.select("set").distinct())
    got = {r.cand_id: r.support or 0 for r in sets.join(support, "set", "left").collect()}
    assert got == {1: 2, 2: 2, 3: 0, 4: 4, 5: 2}
