"""Small statistical helpers: chi-square tail and sampling bounds.

The chi-square upper tail is the regularised upper incomplete gamma
function Q(dof/2, x/2), evaluated with the classic series and continued
fraction.  It runs inside a pandas UDF over already-aggregated rows (one per
batch), never over raw data.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship this module's helpers with the UDF, so executors need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Confidence used by the Dvoretzky-Kiefer-Wolfowitz bound: failure rate 0.001.
DKW_ALPHA = 0.001
# Two-sided normal quantile for 99.9% confidence.
Z_999 = 3.29


def _upper_gamma_q(a: float, x: float) -> float:
    if x is None or a is None or math.isnan(x) or a <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        p = total * math.exp(-x + a * math.log(x) - gln)
        return max(0.0, 1.0 - p)
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


def chi2_sf(x: float, dof: float) -> float:
    """Upper tail probability of the chi-square distribution."""
    return _upper_gamma_q(dof / 2.0, x / 2.0)


@F.pandas_udf(DoubleType())
def chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(float(a), float(b)) if pd.notna(a) and pd.notna(b)
                      else np.nan for a, b in zip(x, dof)], dtype="float64")


def dkw_bound(n: Column | str) -> Column:
    """sqrt(ln(2/alpha) / (2n)): the DKW half-width for a sample of n."""
    n = F.col(n) if isinstance(n, str) else n
    return F.sqrt(F.lit(math.log(2.0 / DKW_ALPHA)) / (F.lit(2.0) * n))


def dkw_bound_value(n: float) -> float:
    return math.sqrt(math.log(2.0 / DKW_ALPHA) / (2.0 * n))


def two_sample_bound(n: str, m: str) -> Column:
    """The gap that two samples of one distribution, n and m large, rarely exceed."""
    return F.sqrt(F.lit(math.log(2.0 / DKW_ALPHA) / 2.0) * (1 / F.col(n) + 1 / F.col(m)))
