"""Exact binomial intervals and the normal distribution, as pandas UDFs.

They run on aggregated groups (one row per segment), never on raw rows.
The regularised incomplete beta function is evaluated by its continued
fraction (modified Lentz method) and inverted by bisection, so no SciPy is
needed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

_lgamma = np.frompyfunc(math.lgamma, 1, 1)


def _betacf(a, b, x, iters=300):
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def betainc(a, b, x):
    """Regularised incomplete beta I_x(a, b), element-wise over arrays."""
    a, b, x = (np.asarray(v, dtype=float) for v in (a, b, x))
    a, b, x = np.broadcast_arrays(a, b, x)
    out = np.zeros_like(x)
    inside = (x > 0) & (x < 1)
    out[x >= 1] = 1.0
    if inside.any():
        ai, bi, xi = a[inside], b[inside], x[inside]
        lbeta = (_lgamma(ai + bi) - _lgamma(ai) - _lgamma(bi)).astype(float)
        front = np.exp(lbeta + ai * np.log(xi) + bi * np.log1p(-xi))
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty_like(xi)
        if direct.any():
            res[direct] = front[direct] * _betacf(ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _betacf(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        out[inside] = res
    return out


def beta_ppf(p, a, b, iters=100):
    """Quantile of the Beta(a, b) distribution by bisection."""
    p, a, b = (np.asarray(v, dtype=float) for v in (p, a, b))
    p, a, b = np.broadcast_arrays(p, a, b)
    lo, hi = np.zeros_like(p), np.ones_like(p)
    for _ in range(iters):
        mid = (lo + hi) / 2
        below = betainc(a, b, mid) < p
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    return (lo + hi) / 2


def clopper_pearson(x, n, level: float = 0.95):
    """Exact two-sided interval for x successes of n, as arrays of
    (lower, upper) proportions; 0 when x = 0 and 1 when x = n."""
    x, n = np.asarray(x, dtype=float), np.asarray(n, dtype=float)
    alpha = 1 - level
    lower = np.where(x > 0, beta_ppf(alpha / 2, np.maximum(x, 1e-12), n - x + 1), 0.0)
    upper = np.where(x < n, beta_ppf(1 - alpha / 2, x + 1, np.maximum(n - x, 1e-12)), 1.0)
    bad = ~(n > 0)
    lower = np.where(bad, np.nan, lower)
    upper = np.where(bad, np.nan, upper)
    return lower, upper


_CI = StructType([StructField("lower", DoubleType()), StructField("upper", DoubleType())])


@F.pandas_udf(_CI)
def _cp_udf(x: pd.Series, n: pd.Series) -> pd.DataFrame:
    lo, up = clopper_pearson(x.to_numpy(dtype=float), n.to_numpy(dtype=float))
    return pd.DataFrame({"lower": lo, "upper": up})


def clopper_pearson_pct(x: Column, n: Column) -> Column:
    """Struct ``(lower, upper)`` of the exact 95% interval, in percent."""
    ci = _cp_udf(x.cast("double"), n.cast("double"))
    return F.struct((ci["lower"] * 100).alias("lower"), (ci["upper"] * 100).alias("upper"))


@F.pandas_udf(DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    """Standard normal probability below z."""
    return z.map(lambda v: None if v is None or np.isnan(v) else 0.5 * math.erfc(-v / math.sqrt(2)))
