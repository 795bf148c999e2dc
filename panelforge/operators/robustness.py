"""How far the fixed-effects regression depends on single areas and on its assumptions.

All of these rest on sums per area.  Removing area effects needs nothing from
other areas, so the cross-products of an area's demeaned columns, year
indicators included, can be added up, or taken away again, without another look
at its rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions.distributions import chi2_upper, f_upper
from panelforge.operators.models import Absorbed, Fit, LinearSystem, _inv, _num, absorb_effects, cluster_meat, fe_ols, gram, independent
from panelforge.session import materialize


# -- influential areas --------------------------------------------------------


def unit_crossproducts(rows: DataFrame, cols: Sequence[str], unit: str = "msoa_code", time: str = "year") -> DataFrame:
    """One row per unit: ``n`` rows, the ``means`` of the columns and their centred cross-products ``within``.

    The columns are ``cols`` and an indicator of each period but the first.
    ``within`` holds the upper triangle of the matrix, row by row.
    """
    periods = sorted(r[0] for r in rows.select(time).distinct().collect())
    every = [F.col(c) for c in cols] + [(F.col(time) == p).cast("double") for p in periods[1:]]
    within = [F.covar_pop(a, b) * F.count(F.lit(1)) for i, a in enumerate(every) for b in every[i:]]
    return rows.groupBy(unit).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in every[:len(cols)]]).alias("means"), F.array(*within).alias("within"))


def _square(upper: np.ndarray) -> np.ndarray:
    size = int((np.sqrt(8 * len(upper) + 1) - 1) / 2)
    out = np.zeros((size, size))
    out[np.triu_indices(size)] = upper
    return out + np.triu(out, 1).T


def _first_slope(within: np.ndarray, spread: np.ndarray, k: int) -> float | None:
    """The slope of the first of ``k`` regressors; the outcome stands before them, period indicators after them."""
    a, d = within[:k + 1, :k + 1], within[k + 1:, k + 1:]
    if len(d):
        cross = within[k + 1:, :k + 1]
        a = a - cross.T @ np.linalg.lstsq(d, cross, rcond=None)[0]
    kept = independent(a, range(1, k + 1), scale=spread)
    return _num((_inv(a[np.ix_(kept, kept)]) @ a[kept, 0])[0]) if 1 in kept else None


def leave_one_out(rows: DataFrame, y: str, xs: Sequence[str], unit: str = "msoa_code", time: str = "year") -> DataFrame:
    """The slope of the first regressor, estimated again without each unit in turn.

    Returns the unit, its number of ``rows``, ``estimate`` (without the unit,
    unit and period effects fitted anew) and ``full_estimate`` (from all rows).
    An estimate is NULL if the other units can't tell the slope.

    Each unit's cross-products are stored once.  Taking them from the total
    leaves exactly those of all other units, so each task solves small systems
    and reads no rows again.
    """
    cols, k = [y, *xs], len(xs)
    units = materialize(unit_crossproducts(rows, cols, unit, time))
    size = len((units.select("within").first() or [[]])[0])
    moments = units.agg(
        F.sum("n"),
        F.array(*[F.sum(F.col("within")[i]) for i in range(size)]),
        F.array(*[F.sum(F.col("n") * F.col("means")[i]) for i in range(k + 1)]),
    ).first()
    if not moments[0]:
        return units.select(unit, F.col("n").alias("rows"), F.lit(None).cast("double").alias("estimate"), F.lit(None).cast("double").alias("full_estimate"))
    total, within = moments[0], _square(np.array(moments[1]))
    centre = np.array(moments[2]) / total
    # Spread around the mean of all rows: within units, and of their means around it.
    between = np.array(units.agg(F.array(*[F.sum(F.col("n") * (F.col("means")[i] - float(c)) ** 2) for i, c in enumerate(centre)])).first()[0])
    spread = np.diag(within)[:k + 1] + between
    full = _first_slope(within, spread, k)

    def refit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for n, means, own in zip(batch["n"], batch["means"], batch["within"]):
                if n == 1:  # its own effect explains it entirely
                    found.append(full)
                    continue
                rest, off = total - n, np.asarray(means) - centre
                if not rest:
                    found.append(None)
                    continue
                own = _square(np.asarray(own))
                left = spread - np.diag(own)[:k + 1] - n * off**2 - (n * off) ** 2 / rest
                found.append(_first_slope(within - own, left, k))
            yield pd.DataFrame({unit: batch[unit], "rows": batch["n"], "estimate": pd.Series(found, dtype="Float64"), "full_estimate": pd.Series([full] * len(batch), dtype="Float64")})

    return units.mapInPandas(refit, f"{unit} string, rows long, estimate double, full_estimate double")


# -- related errors -----------------------------------------------------------


def standard_errors_by_grouping(ab: Absorbed, y: str, xs: Sequence[str], neighbours: DataFrame) -> list[tuple]:
    """(grouping, term, estimate, std_error) of one fit under three views of which errors are related.

    ``authority``: within clusters.  ``area``: within units.  ``neighbours``:
    within units and between neighbouring ones; ``neighbours`` has each pair in
    both directions as ``src`` and ``dst``.  That covariance isn't sure to be
    positive, and a negative variance gives no standard error.
    """
    fit, ls = fe_ols(ab, y, xs)
    errors = {"authority": fit.se, "area": {}, "neighbours": {}}
    if fit.kept:
        k, kept = len(fit.kept), [ls.base.index(x) for x in fit.kept]
        bread = _inv(ls.A[np.ix_(kept, kept)])
        residual = ls.expr(ls.vec(y) - sum(fit.coef[x] * ls.vec(x) for x in fit.kept))
        names = [f"s{i}" for i in range(k)]
        scores = materialize(ab.df.groupBy(ab.unit).agg(*[F.sum(ab.tilde(x) * residual).alias(s) for x, s in zip(fit.kept, names)]))
        within = gram(scores, [F.col(s) for s in names])
        free = ab.N - k - ab.T
        factor = ab.U / (ab.U - 1) * (ab.N - 1) / free if ab.U > 1 and free > 0 else np.nan
        around = (neighbours.select("src", "dst").distinct().join(scores.withColumnRenamed(ab.unit, "dst"), "dst")
                  .groupBy("src").agg(*[F.sum(s).alias(f"n{s}") for s in names]))
        sums = (scores.join(around, scores[ab.unit] == around["src"])
                .agg(*[F.sum(F.col(a) * F.col(f"n{b}")) for a in names for b in names]).first())
        between = np.array([v or 0.0 for v in sums]).reshape(k, k)
        for name, v in (("area", factor * bread @ within @ bread), ("neighbours", bread @ (within + (between + between.T) / 2) @ bread)):
            errors[name] = {x: _num(np.sqrt(v[i, i])) if v[i, i] >= 0 else None for i, x in enumerate(fit.kept)}
    return [(name, x, _num(fit.coef.get(x)), se.get(x)) for name, se in errors.items() for x in fit.terms]


# -- fixed or random effects --------------------------------------------------


def between_fit(ab: Absorbed, y: str, xs: Sequence[str]) -> Fit:
    """Least squares over the units' means, with an intercept and classical errors."""
    means = materialize(ab.df.groupBy(ab.unit).agg(*[F.avg(c).alias(c) for c in (y, *xs)]))
    centre = means.agg(*[F.avg(c).alias(c) for c in (y, *xs)]).first()
    every = [F.col(c) - F.lit(centre[c]) for c in (y, *xs)]
    a = gram(means, every)
    # A column that is the same in every unit leaves only rounding errors.
    size = np.array([a[i, i] + ab.U * (centre[c] or 0.0) ** 2 * 1e-12 for i, c in enumerate((y, *xs))])
    kept = independent(a, range(1, len(xs) + 1), scale=size)
    names, free = [xs[i - 1] for i in kept], ab.U - len(kept) - 1
    bread = _inv(a[np.ix_(kept, kept)])
    slopes = bread @ a[kept, 0]
    rss = max(float(a[0, 0] - slopes @ a[kept, 0]), 0.0)
    v = bread * (rss / free if free > 0 else np.nan)
    return Fit(list(xs), names, dict(zip(names, slopes)), v, {}, free, rss, ab.U, len(kept))


def fixed_or_random(ab: Absorbed, y: str, xs: Sequence[str]) -> tuple[float | None, int, float | None]:
    """Test on the difference of the within and the between slopes: (statistic, df, p_value).

    If unit effects were unrelated to the regressors, both would estimate the
    same slopes.  Only terms that both fits can tell are compared.
    """
    within, _ = fe_ols(ab, y, xs, se="classical")
    between = between_fit(ab, y, xs)
    both = [x for x in within.kept if x in between.kept]
    if not both or within.df_t <= 0 or between.df_t <= 0:
        return None, len(both), None
    v = sum(f.vcov[np.ix_(at, at)] for f in (within, between) for at in [[f.kept.index(x) for x in both]])
    d = np.array([within.coef[x] - between.coef[x] for x in both])
    statistic = _num(d @ _inv(v) @ d) if np.diag(v).min() > 0 else None
    return statistic, len(both), chi2_upper(statistic, len(both)) if statistic is not None else None


# -- functional form ----------------------------------------------------------


def functional_form(ab: Absorbed, y: str, xs: Sequence[str]) -> tuple[float | None, int, int, float | None]:
    """Test whether powers of the fitted values add to the fit: (statistic, df1, df2, p_value).

    The fitted values include both effects.  Their second and third powers are
    further regressors of a second fit.  Before that they are centred and
    scaled, which changes nothing in exact arithmetic and keeps the powers apart.
    """
    fit, ls = fe_ols(ab, y, xs)
    residual = ls.expr(ls.vec(y) - sum((fit.coef[x] * ls.vec(x) for x in fit.kept), np.zeros(len(ls.base))))
    fitted = ab.df.select(ab.unit, ab.time, ab.cluster, y, *xs, (F.col(y) - residual).alias("_fitted"))
    centre, spread = fitted.agg(F.avg("_fitted"), F.stddev_pop("_fitted")).first()
    added = 0
    if spread:
        z = (F.col("_fitted") - F.lit(centre)) / F.lit(spread)
        powers = ["_square", "_cube"]
        again = absorb_effects(fitted.withColumns({"_square": z**2, "_cube": z**3}), [y, *xs, *powers], ab.unit, ab.time, ab.cluster)
        wide = LinearSystem(again, [y, *fit.kept, *powers])
        kept = independent(wide.A, range(1, len(wide.base)), scale=wide.scale)
        added = len(kept) - fit.k
        rss = wide.fit(wide.vec(y), [wide.vec(wide.base[i]) for i in kept])["rss"]
    free = ab.N - fit.k - added - ab.D
    if added < 1 or free < 1 or not rss > 0:
        return None, added, free, None
    statistic = _num((fit.rss - rss) / added / (rss / free))
    return statistic, added, free, f_upper(statistic, added, free)
