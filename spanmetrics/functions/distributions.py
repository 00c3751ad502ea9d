"""Normal, Student t and chi-square tail functions, and vectorised UDFs over them.

Spark has no built-in distribution functions, so p-values and t quantiles
are computed by these small helpers. They run only on result rows (one row
per metric, arm or segment), never on the input data.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_sf_1df(x: float) -> float:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    # Modified Lentz evaluation of the continued fraction of the incomplete beta.
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    if math.isinf(df):
        return normal_cdf(t)
    tail = 0.5 * regularized_beta(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t > 0 else tail


def t_two_sided_p(t: float, df: float) -> float:
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(q: float, df: float) -> float:
    """Inverse of the Student t CDF by bisection (monotone, so it always converges)."""
    if q == 0.5:
        return 0.0
    lo, hi = -1e3, 1e3
    while t_cdf(hi, df) < q:
        hi *= 2.0
    while t_cdf(lo, df) > q:
        lo *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-12:
            break
    return 0.5 * (lo + hi)


def _vectorised(fn, *series: pd.Series) -> pd.Series:
    out = []
    for values in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            out.append(None)
        else:
            try:
                out.append(float(fn(*values)))
            except (ValueError, ZeroDivisionError, OverflowError):
                out.append(None)
    return pd.Series(out, dtype="float64")


def _double_udf(fn):
    """A vectorised UDF over ``fn``, built when a column is requested (not at import)."""

    def apply(*columns: pd.Series) -> pd.Series:
        return _vectorised(fn, *columns)

    return pandas_udf(apply, "double")


def normal_p(z: Column) -> Column:
    """Two-sided normal p-value of a z statistic."""
    return _double_udf(normal_two_sided_p)(z.cast("double"))


def normal_cdf_col(z: Column) -> Column:
    return _double_udf(normal_cdf)(z.cast("double"))


def chi2_p_1df(x: Column) -> Column:
    return _double_udf(chi2_sf_1df)(x.cast("double"))


def t_p(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value."""
    return _double_udf(t_two_sided_p)(t.cast("double"), df.cast("double"))


def t_quantile_col(q: Column | float, df: Column) -> Column:
    from pyspark.sql import functions as F

    q_col = q if isinstance(q, Column) else F.lit(float(q))
    return _double_udf(t_quantile)(q_col.cast("double"), df.cast("double"))
