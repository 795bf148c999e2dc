"""Small hand-built inputs with known answers: edge cases, apportionment, models, lattice."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.functions import aggregates as A
from panelforge.functions import columns as C
from panelforge.functions.distributions import chi2_upper, f_upper, normal_upper, t_two_sided
from panelforge.operators import apportion, models, profile, spatial
from panelforge.operators.geography import epc_rebase, price_index_years

# -- column rules ---------------------------------------------------------------------


def test_fiscal_year_edges(spark):
    df = spark.createDataFrame(
        [("2021-03-31",), ("2021-04-01",), ("2022-03-31",), ("2025-03-31",), ("2025-04-01",), (None,)], "d string"
    )
    got = [r[0] for r in df.select(C.fiscal_year(F.col("d").cast("date"))).collect()]
    assert got == [None, 2022, 2022, 2025, None, None]


def test_strict_sum_and_skip(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "v double")
    row = df.agg(A.strict_sum("v").alias("s"), F.sum("v").alias("k")).first()
    assert row["s"] is None and row["k"] == 4.0


def test_modal_value_ties_go_to_first_seen(spark):
    df = spark.createDataFrame([("k", "b", 0), ("k", "a", 1), ("k", "a", 2), ("k", "b", 3)], "g string, v string, o int")
    assert A.modal_value(df, ["g"], "v", F.col("o")).first()["v"] == "b"
    df2 = spark.createDataFrame([("k", "a", 0), ("k", None, 1), ("k", None, 2)], "g string, v string, o int")
    assert A.modal_value(df2, ["g"], "v", F.col("o")).first()["v"] is None


def test_count_distinct_counts_null(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "y int")
    assert df.agg(F.count_distinct(F.struct("y"))).first()[0] == 3


def test_sentinel_and_ratio_rules(spark):
    df = spark.createDataFrame([("-",), ("12",), ("x",), ("1,234",)], "s string")
    assert [r[0] for r in df.select(C.sentinel_to_zero("s")).collect()] == [0.0, 12.0, None, 1234.0]
    pairs = spark.createDataFrame([(5.0, 10.0), (5.0, 0.0), (0.0, 0.0), (None, 10.0)], "n double, d double")
    assert [r[0] for r in pairs.select(C.safe_ratio("n", "d")).collect()] == [0.5, 0.0, None, None]


def test_round_half_even_and_contains(spark):
    assert spark.range(1).select(C.round_half_even(F.lit(0.0625), 3)).first()[0] == pytest.approx(0.062)
    df = spark.createDataFrame([("E01",), ("W01",), ("NONE",), (None,)], "c string")
    assert sorted(r[0] for r in df.where(C.contains_english("c")).collect()) == ["E01", "NONE"]


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "epc double")
    row = profile.numeric_summary(df, "epc").first()
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 3.0, 5.0)


def test_epc_rebase_absent_versus_null(spark):
    links = spark.createDataFrame(
        [("MSOA", "o1", "N"), ("MSOA", "o2", "N"), ("MSOA", "o3", "N")], "geo_level string, old_code string, new_code string"
    )
    absent = spark.createDataFrame([(2022, "o1", 40.0), (2022, "o2", 60.0)], "year int, msoa_code string, all_dwellings double")
    assert epc_rebase(absent, links).first()["epc_prop_c"] == 50.0
    present = absent.unionByName(spark.createDataFrame([(2022, "o3", None)], "year int, msoa_code string, all_dwellings double"))
    assert epc_rebase(present, links).first()["epc_prop_c"] is None


def test_price_index_needs_six_rows(spark, tmp_path):
    df = spark.createDataFrame([("2019-20", 90.0)], "period string, deflator double")
    path = str(tmp_path / "p")
    df.write.parquet(path)
    from panelforge.sources.tables import ORDER_FILE, ORDER_ROW

    ordered = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_path").alias(ORDER_FILE), F.col("_metadata.row_index").alias(ORDER_ROW)
    )
    with pytest.raises(ValueError):
        price_index_years(ordered)


# -- apportionment with a merge and a split --------------------------------------------


@pytest.fixture()
def small_areas(spark):
    regs = spark.createDataFrame(
        [(2022, "p1", "a", "ALL", 60.0), (2022, "p1", "b", "ALL", 40.0), (2022, "p2", "b", "ALL", 50.0),
         (2022, "p2", "c", "ALL", 150.0), (2022, "p3", "c", "ALL", 50.0)],
        "year int, practice_code string, lsoa_code string, sex string, patients double",
    )
    cost = spark.createDataFrame(
        [("p1", 2022, 1000.0, 0.0, 0.0), ("p2", 2022, 400.0, 0.0, 0.0), ("p9", 2022, 77.0, 0.0, 0.0)],
        "practice_code string, year int, cost double, items double, quantity double",
    )
    rate = spark.createDataFrame([(2022, "p1", 0.2), (2022, "p2", 0.1)], "year int, practice_code string, prevalence double")
    changes = spark.createDataFrame(
        [("LSOA", "a", "X"), ("LSOA", "b", "X"), ("LSOA", "c", "Y"), ("LSOA", "c", "Z")],
        "geo_level string, old_code string, new_code string",
    )
    hier = spark.createDataFrame([("X", "E1", "L"), ("Y", "E1", "L"), ("Z", "E2", "L")], "lsoa21cd string, msoa21cd string, ladcd string")
    return regs, cost, rate, changes, hier


def test_apportion_merge_and_split(spark, small_areas):
    regs, cost, rate, changes, hier = small_areas
    shares = apportion.registration_shares(regs)
    assert sorted(r["share"] for r in shares.collect()) == pytest.approx(sorted([0.6, 0.4, 0.25, 0.75, 1.0]))
    lsoa = apportion.apportion_amounts(shares, cost)
    got = {r["lsoa_code"]: r["cost"] for r in lsoa.collect()}
    assert got == pytest.approx({"a": 600.0, "b": 500.0, "c": 300.0})
    study = {r["msoa_code"]: r["msoa_cost"] for r in apportion.rollup_amounts(lsoa, changes, hier).collect()}
    assert study == pytest.approx({"E1": 2500.0, "E2": 300.0})
    kept = {r["msoa_code"]: r["msoa_cost"] for r in apportion.rollup_amounts(lsoa, changes, hier, conserve=True).collect()}
    assert kept == pytest.approx({"E1": 1250.0, "E2": 150.0})


def test_apportion_rates(spark, small_areas):
    regs, cost, rate, changes, hier = small_areas
    shares = apportion.registration_shares(regs)
    lsoa = {r["lsoa_code"]: (r["smok_rate"], r["patients"]) for r in apportion.apportion_rate(shares, rate).collect()}
    assert lsoa["a"] == pytest.approx((0.12, 60.0)) and lsoa["b"] == pytest.approx((0.105, 90.0))
    assert lsoa["c"] == pytest.approx((0.075, 200.0))
    msoa = {r["msoa_code"]: r["smokprev"] for r in apportion.rollup_rate(apportion.apportion_rate(shares, rate), changes, hier).collect()}
    assert msoa["E1"] == pytest.approx(0.084818, abs=1e-6) and msoa["E2"] == pytest.approx(0.075)
    weighted = apportion.apportion_rate(shares, rate, weighting="patients")
    msoa2 = {r["msoa_code"]: r["smokprev"] for r in apportion.rollup_rate(weighted, changes, hier, conserve=True).collect()}
    assert msoa2["E1"] == pytest.approx(0.13) and msoa2["E2"] == pytest.approx(0.075)


# -- panel models on the 48-row worked panel --------------------------------------------


@pytest.fixture(scope="module")
def worked(spark):
    rows = []
    for u in range(12):
        for t in range(4):
            z = (u * u + 3 * u * t + t * t) % 11
            w = (5 * u + u * t * t + 2 * t) % 7
            v = (u * u * t + 3 * u + t) % 5
            x = 2 * z + w + v + u
            y = 3 * x - 2 * w + 2 * v + ((u * t + u) % 3) + 5 * u + 7 * t
            rows.append((u, t, u // 2, float(z), float(w), float(x), float(y)))
    return spark.createDataFrame(rows, "u int, t int, g int, z double, w double, x double, y double")


def _ab(df, cols=("y", "x", "w", "z"), extra=None):
    return models.absorb_effects(df, list(cols), unit="u", time="t", cluster="g", extra_dummies=extra)


def test_fe_ols_worked(worked):
    ab = _ab(worked)
    fit, ls = models.fe_ols(ab, "y", ["x", "w"])
    assert [fit.coef["x"], fit.coef["w"]] == pytest.approx([3.136459, -2.075950], abs=1e-6)
    assert [fit.se["x"], fit.se["w"]] == pytest.approx([0.025880, 0.249942], abs=1e-6)
    stats = models.fit_stats(ab, ls, fit, "y")
    assert stats[5] == pytest.approx(120.235522, abs=1e-5) and stats[9] == pytest.approx(0.994557, abs=1e-6)


def test_fe_ols_unbalanced_is_exact(worked):
    drop = ((F.col("u") == 0) & (F.col("t") == 0)) | ((F.col("u") == 5) & (F.col("t") == 2)) | (
        (F.col("u") == 7) & (F.col("t") == 3)
    )
    fit, _ = models.fe_ols(_ab(worked.where(~drop), ("y", "x", "w")), "y", ["x", "w"])
    assert [fit.coef["x"], fit.coef["w"]] == pytest.approx([3.125286, -2.042463], abs=1e-6)


def test_iv_and_diagnostics_worked(worked):
    ab = _ab(worked)
    iv = models.fe_iv(ab, "y", "x", ["w"], ["z"])
    assert [iv.fit.coef["x"], iv.fit.coef["w"]] == pytest.approx([3.108338, -2.041105], abs=1e-6)
    assert [iv.fit.se["x"], iv.fit.se["w"]] == pytest.approx([0.023285, 0.243848], abs=1e-6)
    f, df1, df2, _ = models.first_stage_f(iv, "x", ab)
    assert (f, df1, df2) == (pytest.approx(1987.440402, abs=1e-4), 1, 31)
    h, _, d2, _ = models.wu_hausman(iv, "y", "x", ab)
    assert (h, d2) == (pytest.approx(379.465415, abs=1e-4), 30)
    fs, _ = models.fe_ols(ab, "x", ["z", "w"])
    assert [fs.coef["z"], fs.coef["w"]] == pytest.approx([2.092041, 1.016743], abs=1e-6)
    assert [v for _, v in models.vif(ab, ["x", "w"])] == pytest.approx([1.722470, 2.343358], abs=1e-6)


def test_iv_interacted_worked(worked):
    extra = {f"z{lv}": F.col("z") * (F.col("t") == lv).cast("double") for lv in range(4)}
    ab = _ab(worked, extra=extra)
    iv = models.fe_iv(ab, "y", "x", ["w"], [f"z{lv}" for lv in range(4)])
    assert [iv.fit.coef["x"], iv.fit.coef["w"]] == pytest.approx([3.111009, -2.044414], abs=1e-6)
    f, df1, df2, _ = models.first_stage_f(iv, "x", ab)
    assert (f, df1, df2) == (pytest.approx(487.681869, abs=1e-4), 4, 28)
    assert models.wu_hausman(iv, "y", "x", ab)[0] == pytest.approx(141.295794, abs=1e-4)


def test_breusch_godfrey_worked(worked):
    stacked = models.breusch_godfrey(worked, "y", ["x", "w"], unit="u", time="t")
    within = models.breusch_godfrey(worked, "y", ["x", "w"], unit="u", time="t", within_unit=True)
    assert (stacked[0], stacked[1]) == (pytest.approx(31.062221, abs=1e-5), 4)
    assert (within[0], within[1]) == (pytest.approx(16.362525, abs=1e-5), 3)


def test_fe_ols_matches_dense_numpy(worked):
    """Slopes and classical errors equal a regression with explicit indicators."""
    pdf = worked.toPandas()
    X = [pdf["x"], pdf["w"], np.ones(len(pdf))]
    X += [(pdf["u"] == k).astype(float) for k in range(1, 12)]
    X += [(pdf["t"] == k).astype(float) for k in range(1, 4)]
    X = np.column_stack(X)
    b, *_ = np.linalg.lstsq(X, pdf["y"], rcond=None)
    rss = float(((pdf["y"] - X @ b) ** 2).sum())
    V = rss / (len(pdf) - X.shape[1]) * np.linalg.inv(X.T @ X)
    fit, _ = models.fe_ols(_ab(worked), "y", ["x", "w"], se="classical")
    assert [fit.coef["x"], fit.coef["w"]] == pytest.approx(b[:2], abs=1e-8)
    assert [fit.se["x"], fit.se["w"]] == pytest.approx(np.sqrt(np.diag(V)[:2]), rel=1e-8)


def test_collinear_term_is_reported_empty(worked):
    df = worked.withColumn("w2", F.col("w") * 2 + F.col("u"))
    fit, _ = models.fe_ols(_ab(df, ("y", "x", "w", "w2")), "y", ["x", "w", "w2"])
    assert "w2" not in fit.kept and set(fit.kept) == {"x", "w"}


# -- lattice ------------------------------------------------------------------------------


def _square(x, y):
    return [[[[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]]]


@pytest.fixture(scope="module")
def lattice(spark):
    rows = [(f"A{r * 3 + c}", _square(float(c), float(r))) for r in range(3) for c in range(3)]
    rows.append(("A9", _square(100.0, 100.0)))
    b = spark.createDataFrame(rows, "msoa21cd string, geometry array<array<array<array<double>>>>")
    edges = spatial.queen_neighbours(spatial.boundary_vertices(b))
    return b, edges


def test_queen_edges_and_weights(lattice):
    _, edges = lattice
    pairs = {(r["src"], r["dst"]) for r in edges.collect()}
    assert len(pairs) == 40 and all((d, s) in pairs for s, d in pairs)
    w = spatial.row_standardised(edges).groupBy("src").agg(F.sum("w").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in w)


def test_morans_i_lattice(spark, lattice):
    _, edges = lattice
    vals = spark.createDataFrame([(f"A{i}", 2024, float(i + 1)) for i in range(10)], "msoa_code string, year int, value double")
    grid = spatial.with_p_values(spatial.morans_i(vals.where(F.col("msoa_code") != "A9"), edges)).first()
    assert grid["moran_i"] == pytest.approx(0.355556, abs=1e-6)
    assert grid["variance"] == pytest.approx(0.023104, abs=1e-6)
    assert grid["p_value"] == pytest.approx(0.000785, abs=1e-6)
    island = spatial.with_p_values(spatial.morans_i(vals, edges)).first()
    assert island["moran_i"] == pytest.approx(0.285859, abs=1e-6)
    assert island["z_score"] == pytest.approx(2.704211, abs=1e-6)


def test_permutation_p_value_close_to_exact(spark):
    """A 5-area line has 120 permutations; the sampled p-value must be close to the exact one."""
    rows = [(f"B{i}", [[[[float(i), 0.0], [i + 1.0, 0.0], [i + 1.0, 1.0], [float(i), 1.0], [float(i), 0.0]]]])
            for i in range(5)]
    b = spark.createDataFrame(rows, "msoa21cd string, geometry array<array<array<array<double>>>>")
    edges = spatial.queen_neighbours(spatial.boundary_vertices(b))
    values = [3.0, 1.0, 4.0, 1.5, 5.0]
    vals = spark.createDataFrame([(f"B{i}", 2024, v) for i, v in enumerate(values)], "msoa_code string, year int, value double")
    got = spatial.morans_i_permutation(vals, edges).first()
    import itertools

    nb = {i: [j for j in (i - 1, i + 1) if 0 <= j < 5] for i in range(5)}

    def moran(x):
        z = np.array(x) - np.mean(x)
        num = sum(z[i] * z[j] / len(nb[i]) for i in range(5) for j in nb[i])
        return 5 / 5 * num / (z @ z)

    obs = moran(values)
    perms = [moran(p) for p in itertools.permutations(values)]
    exact = np.mean([p >= obs - 1e-12 for p in perms])
    assert got["moran_i"] == pytest.approx(obs, abs=1e-9)
    assert abs(got["p_value"] - exact) < 0.03


def test_components(spark, lattice):
    b, edges = lattice
    comp = {r["msoa21cd"]: (r["component"], r["size"]) for r in spatial.connected_components(b, edges).collect()}
    assert comp["A8"] == ("A0", 9) and comp["A9"] == ("A9", 1)


# -- distributions --------------------------------------------------------------------------


def test_tail_probabilities():
    assert normal_upper(1.959963984540054) == pytest.approx(0.025, abs=1e-12)
    assert t_two_sided(2.0, 10) == pytest.approx(0.07338803, abs=1e-7)
    assert f_upper(3.0, 2, 20) == pytest.approx(0.07253, abs=1e-5)
    assert chi2_upper(3.84145882, 1) == pytest.approx(0.05, abs=1e-7)
    assert math.isclose(chi2_upper(10.0, 4), 0.04042768, abs_tol=1e-7)


def test_other_than_drops_the_unit_and_null_keys(spark):
    df = spark.createDataFrame([("E02000001", 1), ("E02000002", 2), (None, 3)], "msoa_code string, v int")
    assert [r["v"] for r in df.where(C.other_than("msoa_code", "E02000001")).collect()] == [2]


def test_panel_follows_rewritten_inputs(spark, sf001, tmp_path):
    from panelforge.plans import jobs

    for name in os.listdir(sf001):
        if name != "price_index.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    prices = spark.read.parquet(os.path.join(sf001, "price_index.parquet")).toPandas()
    total = []
    for factor in (1, 2):
        changed = prices.copy()
        changed.loc[changed.index[:-1], "deflator"] *= factor
        changed.to_parquet(tmp_path / "price_index.parquet")
        spark.catalog.refreshByPath(str(tmp_path))
        total.append(jobs._panel(spark, str(tmp_path)).agg(F.sum("msoa_cost_real")).first()[0])
    assert total[0] and total[1] and total[0] != pytest.approx(total[1])


@pytest.mark.parametrize("text,value", [("12d", None), ("3f", None), ("NaN", None), ("1,234.5", 1234.5), (" -2e3 ", -2000.0), (".5", 0.5), ("7.", 7.0), ("", None)])
def test_only_numbers_are_read_as_numbers(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(C.to_number("t")).first()[0] == value


def test_long_chains_resolve(spark):
    from panelforge.operators import geography, spatial

    name = lambda i: f"E{(i * 2 if i < 200 else (i - 200) * 2 + 1):05d}"  # ids in two ascending runs
    nodes = spark.createDataFrame([(name(i),) for i in range(400)], "msoa21cd string")
    edges = spark.createDataFrame([(name(i), name(i + 1)) for i in range(399)], "src string, dst string")
    assert {tuple(r) for r in spatial.connected_components(nodes, edges).select("component", "size").collect()} == {("E00000", 400)}


def test_permutation_test_of_periods_without_a_statistic(spark):
    values = spark.createDataFrame(
        [("a", 2022, 1.0), ("b", 2022, 2.0), ("c", 2022, 4.0), ("a", 2023, 5.0), ("c", 2023, 1.0), ("a", 2024, 3.0), ("b", 2024, 3.0)],
        "msoa_code string, year int, value double")
    edges = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    found = {r["year"]: r for r in spatial.morans_i_permutation(values, edges, permutations=9).collect()}
    assert set(found) == {2022, 2023, 2024} and found[2022]["p_value"] > 0
    for year in (2023, 2024):  # no neighbours, and equal values
        assert found[year]["moran_i"] is None and found[year]["p_value"] is None


def test_permuted_values_are_ranked_in_tasks_by_their_number(spark, monkeypatch):
    values = spark.range(2000).select(F.col("id").cast("string").alias("msoa_code"), (F.col("id") % 2).alias("year"), F.rand(1).alias("value"))
    edges = spark.range(1999).select(F.col("id").cast("string").alias("src"), (F.col("id") + 1).cast("string").alias("dst"))
    placed = []
    monkeypatch.setattr(spatial, "materialize", lambda df: placed.append(df) or df)
    spatial.morans_i_permutation(values, edges)
    plan = placed[0]._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(year#\d+L?, p#\d+, (\d+)\), REPARTITION_BY_NUM", plan)) == {"4"}  # 1,998,000 values
