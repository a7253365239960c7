"""Training and scoring the three MLlib classifiers on whole data or a block.

Features travel as ``ARRAY<DOUBLE>`` and become MLlib vectors only here.
Inputs are persisted and counted before the timer starts, so fit time
measures fitting, not reading.  Accuracy is one aggregate over the
predictions: the share of rows whose prediction equals the label.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALGORITHMS = ("decision_tree", "random_forest", "logistic_regression")

# Model settings: tree depth 10 with at least 10 rows per child; forest of
# 20 trees of depth 5; logistic regression with at most 500 iterations and
# L2 penalty 0.1.
TREE_MAX_DEPTH = 10
TREE_MIN_INSTANCES = 10
FOREST_TREES = 20
FOREST_MAX_DEPTH = 5
LOGISTIC_MAX_ITER = 500
LOGISTIC_REG = 0.1


def estimator(algorithm: str, seed: int):
    if algorithm == "decision_tree":
        return DecisionTreeClassifier(maxDepth=TREE_MAX_DEPTH,
                                      minInstancesPerNode=TREE_MIN_INSTANCES, seed=seed)
    if algorithm == "random_forest":
        return RandomForestClassifier(numTrees=FOREST_TREES, maxDepth=FOREST_MAX_DEPTH, seed=seed)
    if algorithm == "logistic_regression":
        return LogisticRegression(maxIter=LOGISTIC_MAX_ITER, regParam=LOGISTIC_REG,
                                  elasticNetParam=0.0, standardization=True)
    raise ValueError(f"unknown algorithm {algorithm}")


def to_ml(df: DataFrame, label: str = "label", features: str = "features",
          keep: tuple[str, ...] = ()) -> DataFrame:
    """(label, features vector, *keep) as MLlib expects."""
    return df.select(*keep, F.col(label).cast("double").alias("label"),
                     array_to_vector(F.col(features)).alias("features"))


def correct_predictions(predictions: DataFrame) -> DataFrame:
    """Rows whose prediction equals the label."""
    return predictions.where(F.col("label") == F.col("prediction"))


def accuracy_col() -> Column:
    """Share of rows whose prediction equals the label."""
    return F.avg((F.col("label") == F.col("prediction")).cast("double"))


@dataclass
class Score:
    algorithm: str
    scope: str
    n_train: int
    n_test: int
    fit_seconds: float | None
    accuracy: float | None


def materialise(df: DataFrame) -> tuple[DataFrame, int]:
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    return cached, cached.count()


def fit_timed(algorithm: str, train: DataFrame, seed: int):
    start = time.perf_counter()
    model = estimator(algorithm, seed).fit(train)
    return model, time.perf_counter() - start


def fit_and_score(algorithm: str, scope: str, train: DataFrame, n_train: int,
                  test: DataFrame, n_test: int, seed: int) -> Score:
    """Fit on ``train`` (already materialised) and score on ``test``."""
    if n_train == 0:
        return Score(algorithm, scope, n_train, n_test, None, None)
    model, seconds = fit_timed(algorithm, train, seed)
    acc = model.transform(test).agg(accuracy_col()).first()[0] if n_test else None
    return Score(algorithm, scope, n_train, n_test, seconds, acc)


SCORE_SCHEMA = ("algorithm string, scope string, n_train bigint, n_test bigint, "
                "fit_seconds double, accuracy double")


def scores_frame(spark, scores: list[Score]) -> DataFrame:
    return spark.createDataFrame(
        [(s.algorithm, s.scope, s.n_train, s.n_test, s.fit_seconds, s.accuracy) for s in scores],
        SCORE_SCHEMA)


def compare_whole_vs_block(train: DataFrame, block: DataFrame, test: DataFrame,
                           algorithms, seed: int) -> list[Score]:
    """Fit each algorithm on the whole training side and on the block and
    score both on the same test side.  All inputs are (label, features)."""
    train, n_train = materialise(train)
    block, n_block = materialise(block)
    test, n_test = materialise(test)
    out = []
    try:
        for algorithm in algorithms:
            out.append(fit_and_score(algorithm, "whole", train, n_train, test, n_test, seed))
            out.append(fit_and_score(algorithm, "block", block, n_block, test, n_test, seed))
    finally:
        for df in (train, block, test):
            df.unpersist()
    return out
