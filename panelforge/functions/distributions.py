"""Tail probabilities of the t, F, chi-squared and normal distributions.

Spark SQL has no distribution functions, so p-values are computed on the
driver for the handful of result rows.  The regularised incomplete beta and
gamma functions use the classical continued-fraction and series expansions
(Abramowitz and Stegun 6.5, 26.5).
"""

from __future__ import annotations

import math

_EPS = 3e-16
_TINY = 1e-300


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    bt = math.exp(lbt)
    if x < (a + 1.0) / (a + b + 2.0):
        return bt * _beta_cf(a, b, x) / a
    return 1.0 - bt * _beta_cf(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x)."""
    if x <= 0.0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, s, delta = a, 1.0 / a, 1.0 / a
        for _ in range(100000):
            ap += 1.0
            delta *= x / ap
            s += delta
            if abs(delta) < abs(s) * _EPS:
                break
        return 1.0 - s * math.exp(-x + a * math.log(x) - gln)
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def _ok(*vals) -> bool:
    return all(v is not None and math.isfinite(v) for v in vals)


def t_two_sided(t: float | None, df: float) -> float | None:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if not _ok(t) or df is None or df <= 0:
        return None
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper(f: float | None, df1: float, df2: float) -> float | None:
    """P(F > f) for the F distribution."""
    if not _ok(f) or df1 is None or df2 is None or df1 <= 0 or df2 <= 0:
        return None
    if f <= 0:
        return 1.0
    return betainc(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))


def chi2_upper(x: float | None, df: float) -> float | None:
    """P(X > x) for chi-squared with ``df`` degrees of freedom."""
    if not _ok(x) or df is None or df <= 0:
        return None
    return gammaincc(df / 2.0, x / 2.0)


def normal_upper(z: float | None) -> float | None:
    """P(Z > z) for the standard normal."""
    if not _ok(z):
        return None
    return 0.5 * math.erfc(z / math.sqrt(2.0))
