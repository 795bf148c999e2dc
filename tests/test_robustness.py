"""Checks of the regression against dense least squares, fitted again for every question."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelforge.functions.distributions import chi2_upper, f_upper
from panelforge.operators import models, robustness

XS = ["x", "w", "v"]


def made_up_panel(seed: int, fixed_w: bool = False) -> pd.DataFrame:
    """Rows of an invented panel: gaps, repeated rows and an area with a single year."""
    r = np.random.default_rng(seed)
    rows = []
    for u in range(14):
        level = r.normal(0, 3)
        for t in range(2022, 2026):
            if r.random() < 0.15 or (u == 3 and t > 2022):
                continue
            x, w, v = r.normal(level, 1), (u % 5 if fixed_w else r.normal(0, 2)), r.normal(0, 1)
            rows.append((f"a{u:02}", t, f"g{u % 4}", 50 + level + 2 * x - w + 0.3 * x * v + t % 7 + r.normal(), x, w, v))
    return pd.DataFrame(rows + rows[:3], columns=["msoa_code", "year", "la_code", "y", *XS])


def _effects(df):
    return np.column_stack([pd.get_dummies(df["msoa_code"]).to_numpy(float), pd.get_dummies(df["year"]).to_numpy(float)])


def _project(df, cols):
    """The columns less what the effects explain, and the number of independent effects."""
    e = _effects(df)
    m = df[cols].to_numpy(float)
    return m - e @ np.linalg.lstsq(e, m, rcond=None)[0], np.linalg.matrix_rank(e)


def _slopes(df, xs):
    m, _ = _project(df, ["y", *xs])
    kept = [i for i in range(len(xs)) if np.abs(m[:, i + 1]).max() > 1e-8]
    b = np.linalg.lstsq(m[:, [i + 1 for i in kept]], m[:, 0], rcond=None)[0]
    return dict(zip([xs[i] for i in kept], b))


@pytest.fixture(scope="module", params=[(1, False), (2, True)], ids=["free", "fixed"])
def panel(request):
    return made_up_panel(*request.param)


def test_leave_one_out_equals_refitting(spark, panel):
    found = {r["msoa_code"]: r for r in robustness.leave_one_out(spark.createDataFrame(panel), "y", XS).collect()}
    full = _slopes(panel, XS)["x"]
    assert set(found) == set(panel["msoa_code"])
    for area, own in panel.groupby("msoa_code"):
        assert found[area]["rows"] == len(own) and found[area]["full_estimate"] == pytest.approx(full, rel=1e-9)
        wanted = full if len(own) == 1 else _slopes(panel[panel["msoa_code"] != area], XS)["x"]
        assert found[area]["estimate"] == pytest.approx(wanted, rel=1e-8)


def test_leave_one_out_without_an_estimate(spark):
    rows = [("a", 2022, 1.0, 1.0), ("a", 2023, 2.0, 3.0), ("b", 2022, 5.0, 2.0), ("b", 2023, 4.0, 2.0), ("c", 2022, 4.0, 2.0), ("c", 2023, 7.0, 2.0)]
    df = spark.createDataFrame(rows, "msoa_code string, year int, y double, x double")
    found = {r["msoa_code"]: r["estimate"] for r in robustness.leave_one_out(df, "y", ["x"]).collect()}
    assert found["a"] is None and found["b"] is not None  # only in area a does x change
    assert robustness.leave_one_out(df.limit(0), "y", ["x"]).count() == 0


def test_error_groupings_equal_dense_sums(spark, panel):
    areas = sorted(panel["msoa_code"].unique())
    links = {(a, b) for i, a in enumerate(areas) for b in (areas[i - 1], areas[(i + 3) % len(areas)]) if a != b}
    links |= {(b, a) for a, b in links} | {("a00", "elsewhere")}
    ab = models.absorb_effects(spark.createDataFrame(panel), ["y", *XS])
    found = {(g, t): (b, s) for g, t, b, s in robustness.standard_errors_by_grouping(ab, "y", XS, spark.createDataFrame(sorted(links), "src string, dst string"))}
    b = _slopes(panel, XS)
    kept, (m, _) = list(b), _project(panel, ["y", *b])
    x = m[:, 1:]
    e = m[:, 0] - x @ np.array(list(b.values()))
    bread, n, spare = np.linalg.inv(x.T @ x), len(panel), len(panel) - len(kept) - panel["year"].nunique()
    for name, key in (("authority", "la_code"), ("area", "msoa_code"), ("neighbours", "msoa_code")):
        s = {g: x[i].T @ e[i] for g, i in panel.reset_index(drop=True).groupby(key).indices.items()}
        if name == "neighbours":
            middle, factor = sum(np.outer(s[i], s[j]) for i in s for j in s if i == j or (i, j) in links), 1
        else:
            middle, factor = sum(np.outer(v, v) for v in s.values()), len(s) / (len(s) - 1) * (n - 1) / spare
        v = np.diag(factor * bread @ middle @ bread)
        for t in XS:
            estimate, error = found[name, t]
            if t not in kept:
                assert estimate is None and error is None
                continue
            i = kept.index(t)
            assert estimate == pytest.approx(b[t])
            assert error == (pytest.approx(np.sqrt(v[i]), rel=1e-6) if v[i] >= 0 else None)


def test_fixed_or_random_equals_dense_fits(spark, panel):
    ab = models.absorb_effects(spark.createDataFrame(panel), ["y", *XS])
    b = _slopes(panel, XS)
    both, (m, effects) = list(b), _project(panel, ["y", *b])
    x, free = m[:, 1:], len(panel) - len(b) - effects
    v1 = np.linalg.inv(x.T @ x) * ((m[:, 0] - x @ np.array(list(b.values()))) ** 2).sum() / free
    means = panel.groupby("msoa_code")[["y", *XS]].mean()
    z = np.column_stack([means[XS].to_numpy(), np.ones(len(means))])
    c, rss = np.linalg.lstsq(z, means["y"].to_numpy(), rcond=None)[:2]
    at = [XS.index(t) for t in both]
    v2 = (np.linalg.inv(z.T @ z) * rss[0] / (len(means) - 4))[np.ix_(at, at)]
    d = np.array([b[t] for t in both]) - c[at]
    wanted = d @ np.linalg.inv(v1 + v2) @ d
    statistic, df, p = robustness.fixed_or_random(ab, "y", XS)
    assert (statistic, df) == (pytest.approx(wanted, rel=1e-6), len(both)) and p == pytest.approx(chi2_upper(wanted, df))


@pytest.mark.parametrize("factor", [1.0, 40.0])
def test_functional_form_equals_second_dense_fit(spark, panel, factor):
    rows = panel.assign(y=panel["y"] * factor)
    b = _slopes(rows, XS)
    m, effects = _project(rows, ["y", *b])
    e = m[:, 0] - m[:, 1:] @ np.array(list(b.values()))
    f = (rows["y"] - e - rows["y"].mean()) / rows["y"].std()
    m, _ = _project(rows.assign(f2=f**2, f3=f**3), ["y", *b, "f2", "f3"])
    rss = ((m[:, 0] - m[:, 1:] @ np.linalg.lstsq(m[:, 1:], m[:, 0], rcond=None)[0]) ** 2).sum()
    free = len(rows) - len(b) - 2 - effects
    wanted = ((e**2).sum() - rss) / 2 / (rss / free)
    found = robustness.functional_form(models.absorb_effects(spark.createDataFrame(rows), ["y", *XS]), "y", XS)
    assert found[:3] == (pytest.approx(wanted, rel=1e-5), 2, free) and found[3] == pytest.approx(f_upper(wanted, 2, free), rel=1e-4)
