"""Distances between distributions, computed by many tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blocksample.operators import distribution
from blocksample.operators.distribution import cdf_gaps, successive_gaps


def _largest_gap(a, b):
    points = np.concatenate([a, b])
    return np.abs(np.searchsorted(np.sort(a), points, "right") / len(a)
                  - np.searchsorted(np.sort(b), points, "right") / len(b)).max()


@pytest.fixture
def spread_values(spark, monkeypatch):
    """Values with many ties, and tasks that take about 500 of them each."""
    monkeypatch.setattr(distribution, "VALUES_PER_PART", 500)
    monkeypatch.setattr(distribution, "SAMPLE_FRACTION", 0.5)
    rng = np.random.default_rng(3)
    values = np.where(rng.random(6000) < 0.3, 1.0, rng.normal(size=6000).round(2))
    pdf = pd.DataFrame({"f": np.arange(6000) % 2, "g": rng.integers(0, 3, 6000), "v": values})
    return pdf, spark.createDataFrame(pdf)


def test_tasks_follow_the_number_of_values(spread_values):
    _, df = spread_values
    rows, parts = distribution._spread(df, ["f", "v"], 6000)
    assert parts == rows.rdd.getNumPartitions() == 12
    assert rows.count() < 6000 and rows.agg(F.sum("_c")).first()[0] == 6000


def test_gaps_from_the_whole_over_many_tasks(spread_values):
    pdf, df = spread_values
    got = {(r.f, r.g): (r.n, r.gap) for r in cdf_gaps(df, "v", "g", ["f"]).collect()}
    want = {k: (len(part), _largest_gap(part.v.to_numpy(), pdf.v[pdf.f == k[0]].to_numpy()))
            for k, part in pdf.groupby(["f", "g"])}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-12) for k in want)


def test_gaps_between_successive_groups_over_many_tasks(spread_values):
    pdf, df = spread_values
    got = {(r.f, r.g): (r.n, r.n_before, r.gap) for r in successive_gaps(df, "v", "g", ["f"]).collect()}
    sides = {k: part.v.to_numpy() for k, part in pdf.groupby(["f", "g"])}
    want = {(f, g): (len(v), len(sides[f, g - 1]), _largest_gap(v, sides[f, g - 1]))
            for (f, g), v in sides.items() if g}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-12) for k in want)
