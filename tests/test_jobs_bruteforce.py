"""Jobs without reference SQL, checked against brute-force NumPy/pandas on the tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from panelforge.plans import jobs, reports
from panelforge.session import scratch_path
from panelforge.sources.tables import Tables

Y, X, Z, W = jobs.OUTCOME, jobs.EXPOSURE, jobs.INSTRUMENT, list(jobs.CONTROLS)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def panel_pd(spark, base):
    return jobs.msoa_panel(spark, base).toPandas()


def _dense(pdf: pd.DataFrame, y: str, xs: list[str]):
    """Least squares with explicit unit and year indicators; returns slopes, residuals, X."""
    units = sorted(pdf["msoa_code"].unique())
    years = sorted(pdf["year"].unique())
    cols = [pdf[x].to_numpy(float) for x in xs] + [np.ones(len(pdf))]
    cols += [(pdf["msoa_code"] == u).to_numpy(float) for u in units[1:]]
    cols += [(pdf["year"] == t).to_numpy(float) for t in years[1:]]
    M = np.column_stack(cols)
    b, *_ = np.linalg.lstsq(M, pdf[y].to_numpy(float), rcond=None)
    return b[: len(xs)], pdf[y].to_numpy(float) - M @ b, M


def _model_rows(pdf, cols, log=False):
    need = ["msoa_code", "year", "la_code", *cols]
    out = pdf.dropna(subset=need).copy()
    if log:
        out = out[out[Y] > 0].copy()
        out[Y] = np.log(out[Y])
    return out


def test_fe_ols_against_dense(spark, base, panel_pd):
    rows = _model_rows(panel_pd, [Y, X, *W])
    got = {r["term"]: r for r in jobs.fe_ols(spark, base).collect()}
    kept = [t for t in [X, *W] if got[t]["estimate"] is not None]
    b, e, M = _dense(rows, Y, kept)
    for i, t in enumerate(kept):
        assert got[t]["estimate"] == pytest.approx(b[i], rel=1e-6, abs=1e-8)
    k = len(kept)
    others = M[:, k:]
    Xt = M[:, :k] - others @ np.linalg.lstsq(others, M[:, :k], rcond=None)[0]
    B = np.linalg.inv(Xt.T @ Xt)
    G = rows["la_code"].nunique()
    meat = np.zeros((k, k))
    for _, idx in rows.groupby("la_code").indices.items():
        s = Xt[idx].T @ e[idx]
        meat += np.outer(s, s)
    N, T = len(rows), rows["year"].nunique()
    c = G / (G - 1) * (N - 1) / (N - (k + T))
    se = np.sqrt(np.diag(c * B @ meat @ B))
    for j, t in enumerate(kept):
        assert got[t]["std_error"] == pytest.approx(se[j], rel=1e-5)
    dropped = [t for t in [X, *W] if t not in kept]
    for t in dropped:
        assert all(got[t][f] is None for f in ("estimate", "std_error", "t_value", "p_value"))


def test_residuals_and_absorbed_columns_sum_to_zero(spark, base):
    res = jobs.model_residuals(spark, base).toPandas()
    assert res.groupby("msoa_code")["residual"].sum().abs().max() < 1e-6
    assert res.groupby("year")["residual"].sum().abs().max() < 1e-6
    ab = jobs.absorb_effects(spark, base).toPandas()
    for c in ["y_tilde", "epc_tilde", "smokprev_tilde", "over65_tilde", "pm25_tilde"]:
        assert ab.groupby("msoa_code")[c].sum().abs().max() < 1e-6
        assert ab.groupby("year")[c].sum().abs().max() < 1e-6


def test_dummy_ols_and_vif_against_dense(spark, base, panel_pd):
    rows = _model_rows(panel_pd, [Y, X, *W], log=True)
    got = {r["term"]: r for r in jobs.dummy_ols(spark, base).collect()}
    kept = [t for t in [X, *W] if got[t]["estimate"] is not None]
    if rows.empty:
        assert not kept
        return
    b, e, M = _dense(rows, Y, kept)
    dof = len(rows) - M.shape[1]
    inv = np.linalg.inv(M.T @ M)
    V = (e @ e) / dof * inv
    for i, t in enumerate(kept):
        assert got[t]["estimate"] == pytest.approx(b[i], rel=1e-6, abs=1e-8)
        assert got[t]["std_error"] == pytest.approx(math.sqrt(V[i, i]), rel=1e-5)
    vifs = {r["term"]: r["vif"] for r in jobs.vif(spark, base).collect()}
    for i, t in enumerate(kept):
        raw = rows[t].to_numpy(float)
        assert vifs[t] == pytest.approx(((raw - raw.mean()) ** 2).sum() * inv[i, i], rel=1e-5)


def test_fe_iv_against_dense(spark, base, panel_pd):
    rows = _model_rows(panel_pd, [Y, X, Z, *W], log=True)
    _, _, M = _dense(rows, Y, [X, *W])
    fx = M[:, 4:]
    Zm = np.column_stack([rows[Z].to_numpy(float), rows[W].to_numpy(float), fx])
    xhat = Zm @ np.linalg.lstsq(Zm, rows[X].to_numpy(float), rcond=None)[0]
    Xh = np.column_stack([xhat, rows[W].to_numpy(float), fx])
    b = np.linalg.lstsq(Xh, rows[Y].to_numpy(float), rcond=None)[0]
    got = {r["term"]: r["estimate"] for r in jobs.fe_iv(spark, base).collect()}
    if got[X] is not None:
        assert got[X] == pytest.approx(b[0], rel=1e-5, abs=1e-8)


def test_serial_correlation_against_numpy(spark, base, panel_pd):
    rows = _model_rows(panel_pd, [Y, X, *W]).sort_values(["msoa_code", "year", Y, X, *W]).reset_index(drop=True)
    Xm = np.column_stack([np.ones(len(rows)), rows[[X, *W]].to_numpy(float)])
    y = rows[Y].to_numpy(float)
    e = y - Xm @ np.linalg.lstsq(Xm, y, rcond=None)[0]
    p = int(rows.groupby("msoa_code").size().min())
    lags = np.column_stack([np.concatenate([np.zeros(j), e[:-j]]) for j in range(1, p + 1)])
    A = np.column_stack([Xm, lags])
    g = np.linalg.lstsq(A, e, rcond=None)[0]
    tss = ((e - e.mean()) ** 2).sum()
    got = jobs.serial_correlation_bg(spark, base).first()
    assert got["df"] == p
    if tss <= 1e-12 * max(1.0, (y ** 2).sum()):
        assert got["statistic"] is None
        return
    r2 = 1 - ((e - A @ g) ** 2).sum() / tss
    assert got["statistic"] == pytest.approx(len(rows) * r2, rel=1e-5, abs=1e-8)


def test_histogram_auto_counts(spark, base, panel_pd):
    v = panel_pd[Y].dropna().to_numpy(float)
    bins = jobs.histogram_auto(spark, base).toPandas().sort_values("bin_lo")
    assert int(bins["count"].sum()) == len(v)
    if v.min() == v.max():
        assert len(bins) == 1 and bins["bin_lo"].iloc[0] == bins["bin_hi"].iloc[0] == v.min()
        return
    assert bins["bin_lo"].iloc[0] <= v.min() and bins["bin_hi"].iloc[-1] >= v.max()
    for _, r in bins.iterrows():
        inside = ((v > r["bin_lo"]) & (v <= r["bin_hi"])) | ((v == r["bin_lo"]) & (r["bin_lo"] == bins["bin_lo"].iloc[0]))
        assert int(inside.sum()) == r["count"]
    width = float(bins["bin_hi"].iloc[0] - bins["bin_lo"].iloc[0])
    mant = width / 10 ** math.floor(math.log10(width))
    assert min(abs(mant - m) for m in (1, 2, 5)) < 1e-9


def test_approx_quantiles_rank_error(spark, base):
    lines = Tables(spark, base).spend_lines.toPandas().drop_duplicates("line_id")
    got = jobs.approx_cost_quantiles_bnf(spark, base).toPandas().set_index("bnf_code")
    for code, grp in lines.dropna(subset=["actual_cost"]).groupby("bnf_code"):
        c = np.sort(grp["actual_cost"].to_numpy())
        n = len(c)
        assert got.loc[code, "lines"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            lo = np.searchsorted(c, got.loc[code, col], side="left")
            hi = np.searchsorted(c, got.loc[code, col], side="right")
            target = p * n
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol


def test_approx_distinct_within_five_percent(spark, base):
    lines = Tables(spark, base).spend_lines.toPandas()
    lines["pc"] = lines["practice_code"].str.strip()
    exact = lines.dropna(subset=["month", "pc"]).groupby("month")["pc"].nunique()
    got = jobs.approx_distinct_practices_month(spark, base).toPandas().set_index("month")["practices"]
    for m, n in exact.items():
        assert abs(got.loc[m] - n) <= 0.05 * n


def test_neighbour_components_against_bfs(spark, base):
    edges = jobs.queen_neighbours(spark, base).toPandas()
    ids = sorted(Tables(spark, base).boundaries.toPandas()["msoa21cd"])
    adj = {i: set() for i in ids}
    for s, d in zip(edges["src"], edges["dst"]):
        adj[s].add(d)
    comp = {}
    for i in ids:
        if i in comp:
            continue
        seen, stack = {i}, [i]
        while stack:
            for n in adj[stack.pop()]:
                if n not in seen:
                    seen.add(n)
                    stack.append(n)
        for n in seen:
            comp[n] = (min(seen), len(seen))
    got = {r["msoa21cd"]: (r["component"], r["size"]) for r in jobs.neighbour_components(spark, base).collect()}
    assert got == comp


def test_spatial_lag_and_map_table(spark, base, panel_pd):
    edges = jobs.queen_neighbours(spark, base).toPandas()
    val = panel_pd.dropna(subset=[Y]).groupby(["msoa_code", "year"])[Y].mean()
    got = jobs.spatial_lag(spark, base).toPandas()
    assert len(got) == len(val)
    for _, r in got.iterrows():
        nb = edges.loc[edges["src"] == r["msoa_code"], "dst"]
        vals = [val[(n, r["year"])] for n in nb if (n, r["year"]) in val.index]
        assert r["neighbours_used"] == len(vals)
        if vals:
            assert r["lag"] == pytest.approx(np.mean(vals))
    m = jobs.residual_map_table(spark, base).toPandas()
    assert (m["scaled"].abs() <= 1 + 1e-12).all()


def test_upsert_and_curation_are_idempotent(spark, base):
    root = scratch_path(spark, "upsert-test")
    first = jobs.practice_month_spend_upsert(spark, base, root=root).toPandas()
    again = jobs.practice_month_spend_upsert(spark, base, root=root).toPandas()
    key = ["practice_code", "month", "bnf_code"]
    pd.testing.assert_frame_equal(
        first.sort_values(key, na_position="first").reset_index(drop=True),
        again.sort_values(key, na_position="first").reset_index(drop=True),
    )
    target = scratch_path(spark, "curated-test")
    once = jobs.spend_lines_curated(spark, base, target=target).count()
    twice = jobs.spend_lines_curated(spark, base, target=target).count()
    assert once == twice == Tables(spark, base).spend_lines.select("line_id").distinct().count()


def test_reports_run(spark, base):
    prof = reports.panel_profile_report(spark, base)
    assert set(r["section"] for r in prof.select("section").distinct().collect()) >= {"balance", "nulls", "summary"}
    est = reports.panel_estimates_report(spark, base)
    assert est.where("section = 'fe_iv'").count() > 0


def test_quarantine_and_clean_tables_partition_the_line_ids(spark, base):
    root = scratch_path(spark, "test_quarantine")
    bad = jobs.spend_line_quarantine(spark, base, root)
    clean = spark.read.parquet(root).where("status = 'clean'")
    ids = Tables(spark, base).spend_lines.select("line_id").distinct()
    assert clean.join(bad, "line_id", "left_semi").isEmpty()
    assert clean.groupBy("line_id").count().where("count > 1").isEmpty()
    both = clean.select("line_id").unionByName(bad.select("line_id"))
    assert both.count() == ids.count()
    assert both.exceptAll(ids).isEmpty() and ids.exceptAll(both).isEmpty()
