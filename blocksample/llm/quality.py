"""Quality classifier learnt from positive and unlabelled text.

Trusted good documents and plain unlabelled ones train a logistic model that
minimises the non-negative unbiased risk: the loss on negatives is what
unlabelled text shows beyond the positives' known share, and never counts as
less than zero.  Known bad documents serve only to estimate that share.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_ROWS = 20_000  # most rows of either kind that the model is fitted on
HELD_OUT = 2
ACCEPT = 0.7


def features(text: str | None) -> np.ndarray:
    """Signals of one whole text: how often each ASCII character occurs, the
    shares of upper case, of words that repeat the one before and of distinct
    words, and lengths."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(np.minimum(data, 128), minlength=129)
    words = (text or "").split()
    n = max(1, len(words))
    repeats = sum(map(eq, words, words[1:])) / n
    distinct = len(set(words)) / n ** 0.9
    upper = counts[65:91].sum() / max(1, counts[65:91].sum() + counts[97:123].sum())
    return np.concatenate([np.log1p(200 * counts / max(1, len(data))),
                           [np.log1p(50 * repeats), distinct, np.log1p(20 * upper),
                            np.log1p(len(words)) / 5, len(data) / n / 10]])


@F.arrow_udf(T.BinaryType())
def text_features(texts: pa.Array) -> pa.Array:
    """Features packed as 32-bit floats."""
    return pa.array([features(t.as_py()).astype(np.float32).tobytes() for t in texts], pa.binary())


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 600, rate: float = 0.03, decay: float = 1e-4) -> np.ndarray:
    """Weights (bias last) that minimise the non-negative risk, by Adam."""
    weights = np.zeros(positive.shape[1], positive.dtype)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = 1 / (1 + np.exp(-positive @ weights)), 1 / (1 + np.exp(-unlabelled @ weights))
        negative = u @ unlabelled / len(u) - prior * (p @ positive / len(p))
        risk = prior * np.log(np.maximum(1 - p, 1e-12)).mean() - np.log(np.maximum(1 - u, 1e-12)).mean()
        slope = (prior * ((p - 1) @ positive / len(p)) + negative) if risk >= 0 else -negative
        slope[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def held_out(id_col: str) -> Column:
    """True for the quarter of ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == HELD_OUT, F.lit(False))


def quality_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality"):
    """Fit on ``docs`` and return a column function from text to a score
    between 0 and 1 (higher: better).

    Positives are documents labelled 1, the unlabelled are any documents; at
    most ``SAMPLE_ROWS`` of each, picked by a hash of the id.  Without any
    positive the score is the prior share of good documents, 0.5 if unknown.
    """
    known = labels.where(~held_out(id_col) & F.col(label_col).isNotNull())
    prior = known.agg(F.avg(F.col(label_col).cast("double"))).first()[0]
    prior = 0.5 if prior is None else min(max(prior, 0.01), 0.99)

    def pick(ids: DataFrame, good: bool) -> DataFrame:
        return (ids.select(F.col(id_col).alias("picked")).orderBy(F.xxhash64("picked", F.lit(good)), "picked")
                .limit(SAMPLE_ROWS).distinct().withColumn("good", F.lit(good)))

    sample = pick(known.where(F.col(label_col) == 1), True).unionByName(
        pick(docs.where(~held_out(id_col)), False))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(sample), F.col("id") == F.col("picked"))
            .select("good", text_features("text").alias("x")).toArrow())
    good = np.array(rows["good"].to_pylist(), bool)
    if not good.any() or good.all():
        constant = float(prior)
        return F.udf(lambda text: constant, "double")
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(len(good), -1)
    mean, spread = x.mean(0), x.std(0) + np.float32(1e-3)
    x = np.column_stack([np.clip((x - mean) / spread, -8, 8), np.ones(len(x), np.float32)])
    weights = fit_positive_unlabelled(x[good], x[~good], prior)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for text in texts:
            z = np.clip((features(text.as_py()) - mean) / spread, -8, 8) @ weights[:-1] + weights[-1]
            scores.append(float(1 / (1 + np.exp(-z))))
        return pa.array(scores, pa.float64())

    return score


def scored_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Score every whole text: id, ``held_out``, ``score`` and ``predicted``.

    Null and empty texts are scored alike; a null id is not held out; repeated
    rows get equal scores; an empty table gives no rows.
    """
    score = quality_score(docs, labels, id_col, text_col)
    return (docs.select(F.col(id_col), held_out(id_col).alias("held_out"), score(F.col(text_col)).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))
