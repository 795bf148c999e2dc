"""Whole-pass jobs: the panel profile, the estimation pass and the full study.

Each report materialises the panel once and runs every step of its pass on
that copy, so the spending lines are scanned once per report rather than
once per statistic.  Results are returned as one long table
(section, key, metric, value) that is easy to store, diff and chart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import models, profile, spatial, spending
from panelforge.plans import jobs
from panelforge.plans.panel import Study, stored_panel
from panelforge.session import materialize, scratch_path
from panelforge.sources import sinks
from panelforge.sources.tables import Tables

LONG_SCHEMA = "section string, key string, metric string, value double"


def to_long(df: DataFrame, section: str, keys: list[str], values: list[str]) -> DataFrame:
    """Unpivot ``values`` of ``df`` into (section, key, metric, value) rows."""
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NA")) for k in keys]) if keys else F.lit("")
    pairs = [F.struct(F.lit(v).alias("metric"), F.col(v).cast("double").alias("value")) for v in values]
    return df.select(F.lit(section).alias("section"), key.alias("key"), F.explode(F.array(*pairs)).alias("_m")).select(
        "section", "key", "_m.metric", "_m.value"
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_panel(panel: DataFrame) -> DataFrame:
    """Every profile of the study's first diagnostic pass, over a materialised panel."""
    y, x = jobs.OUTCOME, jobs.EXPOSURE
    parts = [
        to_long(profile.panel_balance(panel), "balance", ["years_present"], ["units"]),
        to_long(profile.duplicate_keys(panel), "duplicate_keys", ["msoa_code", "year"], ["rows"]),
        to_long(profile.null_profile(panel), "nulls", ["column_name"], ["nulls"]),
        to_long(profile.within_variation(panel, x), "within_variation", ["msoa_code"], ["n", "mean", "sd", "range"]),
        to_long(profile.dispersion_ratio(panel, y), "dispersion", [], ["mean", "variance", "var_to_mean", "mean_to_var"]),
        to_long(profile.numeric_summary(panel, x), "summary", [],
                ["min", "q1", "median", "mean", "q3", "max", "nulls"]),
        to_long(profile.share_below(panel, x), "share_below", [], ["threshold", "n", "share"]),
        to_long(profile.histogram_auto(panel, y), "histogram", ["bin_lo", "bin_hi"], ["count"]),
        to_long(profile.histogram_faceted(panel, y), "histogram_faceted", ["transform", "year", "bin"],
                ["bin_centre", "count"]),
        to_long(profile.scatter_bins(panel, x, y), "scatter", ["x_bin", "y_bin"], ["count"]),
        to_long(profile.correlation_matrix(panel, [y, x, jobs.INSTRUMENT, *jobs.CONTROLS]), "correlation",
                ["var_a", "var_b"], ["value"]),
    ]
    return _union(parts)


def panel_profile_report(spark: SparkSession, base: str) -> DataFrame:
    """Profile the panel once: balance, missing values, spread, summaries and bins."""
    return profile_panel(stored_panel(spark, base))


def _coef_long(spark: SparkSession, section: str, fit: models.Fit) -> DataFrame:
    df = models.coef_frame(spark, fit)
    return to_long(df, section, ["term"], ["estimate", "std_error", "t_value", "p_value"])


def estimate_panel(spark: SparkSession, panel: DataFrame, edges: DataFrame, boundary_ids: DataFrame) -> DataFrame:
    """The study's estimation pass over a materialised panel.

    First stage, both IV fits with instrument strength and the endogeneity
    test, the levels fixed-effects fit, the indicator regression with its
    variance inflation, both serial-correlation tests and Moran's I of the
    fixed-effects residuals.
    """
    y, x, z, w = jobs.OUTCOME, jobs.EXPOSURE, jobs.INSTRUMENT, list(jobs.CONTROLS)
    frames = []

    fs_ab = jobs._absorbed(panel, [x, z, *w])
    fs, _ = models.fe_ols(fs_ab, x, [z, *w])
    frames.append(_coef_long(spark, "first_stage", fs))

    strength = []
    for name, inter in (("fe_iv", False), ("fe_iv_interacted", True)):
        ab, iv = jobs._iv(panel, inter)
        frames.append(_coef_long(spark, name, iv.fit))
        strength.append((name, *models.first_stage_f(iv, x, ab)))
        if not inter:
            wh = models.wu_hausman(iv, y, x, ab)
            frames.append(
                to_long(spark.createDataFrame([wh], "statistic double, df1 int, df2 bigint, p_value double"),
                        "wu_hausman", [], ["statistic", "df1", "df2", "p_value"])
            )
    frames.append(
        to_long(spark.createDataFrame(strength, "model string, f_stat double, df1 int, df2 bigint, p_value double"),
                "first_stage_f", ["model"], ["f_stat", "df1", "df2", "p_value"])
    )

    ols_ab = jobs.ols_sample(panel)
    ols, ls = models.fe_ols(ols_ab, y, list(jobs.TERMS))
    frames.append(_coef_long(spark, "fe_ols", ols))
    frames.append(
        to_long(spark.createDataFrame([models.fit_stats(ols_ab, ls, ols, y)], models.FIT_STATS_SCHEMA),
                "fe_ols_fit", [], ["nobs", "units", "years", "clusters", "k", "rss", "rmse", "r2", "adj_r2", "within_r2"])
    )

    log_ab = jobs.log_sample(panel)
    dols, _ = models.fe_ols(log_ab, y, list(jobs.TERMS), se="classical")
    frames.append(_coef_long(spark, "dummy_ols", dols))
    frames.append(to_long(spark.createDataFrame(models.vif(log_ab, list(jobs.TERMS)), "term string, vif double"),
                          "vif", ["term"], ["vif"]))

    rows = models.model_rows(panel, [y, *jobs.TERMS])
    for name, within in (("serial_correlation_bg", False), ("serial_correlation_within_unit", True)):
        res = models.breusch_godfrey(rows, y, list(jobs.TERMS), within_unit=within)
        frames.append(to_long(spark.createDataFrame([res], "statistic double, df int, p_value double"),
                              name, [], ["statistic", "df", "p_value"]))

    resid = models.residual_frame(ols_ab, ls, ols, y)
    values = materialize(
        resid.groupBy("msoa_code", "year").agg(F.avg("residual").alias("value")).join(
            boundary_ids, "msoa_code", "left_semi"
        )
    )
    mi = spatial.with_p_values(spatial.morans_i(values, edges))
    frames.append(to_long(mi, "morans_i", ["year"],
                          ["areas", "moran_i", "expectation", "variance", "z_score", "p_value"]))
    return _union(frames)


def panel_estimates_report(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole estimation pass in one job and return it as one long table."""
    panel = stored_panel(spark, base)
    t = Tables(spark, base)
    edges = materialize(spatial.queen_neighbours(spatial.boundary_vertices(t.boundaries)))
    ids = t.boundaries.select(F.col("msoa21cd").alias("msoa_code")).distinct()
    return estimate_panel(spark, panel, edges, ids)


# -- the whole study, restartable ----------------------------------------------------------


def finished(spark: SparkSession, out: str, name: str, write: Callable[[str], None]) -> str:
    """The folder that holds stage ``name``, written now unless an earlier run finished it.

    Every attempt writes to a folder of its own, and its path is recorded only
    afterwards: what a stopped run left half written is never read and never
    in the way.
    """
    log = f"{out}/finished/{name}"
    try:
        row = spark.read.schema("path string").parquet(log).first()
    except AnalysisException:
        row = None
    if row:
        return row["path"]
    path = f"{out}/{name}-{uuid.uuid4().hex[:12]}"
    write(path)
    spark.createDataFrame([(path,)], "path string").write.mode("append").parquet(log)
    return path


def _stage(spark: SparkSession, out: str, name: str, build, partition_by=(), manifest=None) -> DataFrame:
    """Write stage ``name`` unless a finished copy exists; return the stored table."""
    path = finished(spark, out, name, lambda path: sinks.write_table(build(), path, partition_by))
    df = spark.read.parquet(path)
    if manifest is not None:
        manifest.append((name, path))
    return df


def study_end_to_end(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the study from raw tables to panel, estimates and map tables.

    Every stage writes its table under ``out`` and the next stage reads that
    table, so lineage never spans more than one stage.  Stages that an
    earlier run with the same ``out`` finished are skipped, so a run stopped part way restarts where it stopped.
    Returns a manifest of (stage, path, rows).
    """
    out = (out or scratch_path(spark, "study")).rstrip("/")
    t = Tables(spark, base)
    st = Study(spark, base)
    manifest: list[tuple[str, str]] = []

    curated = _stage(spark, out, "spend_lines", lambda: spending.curate_lines(t.spend_lines), ["year"], manifest)
    st.practice_totals = _stage(
        spark, out, "practice_year_spend",
        lambda: spending.practice_year_totals(curated, unique_lines=True), (), manifest,
    )
    st.hierarchy = _stage(spark, out, "lsoa_hierarchy", lambda: st.hierarchy, (), manifest)
    st.lsoa_spend = _stage(spark, out, "lsoa_spend", lambda: st.lsoa_spend, (), manifest)
    st.lsoa_smoking = _stage(spark, out, "lsoa_smoking", lambda: st.lsoa_smoking, (), manifest)
    st.msoa_spend = _stage(spark, out, "msoa_spend", lambda: st.msoa_spend, (), manifest)
    st.msoa_smoking = _stage(spark, out, "msoa_smoking", lambda: st.msoa_smoking, (), manifest)
    st.covariates = _stage(spark, out, "area_covariates", lambda: st.covariates, (), manifest)
    panel = _stage(spark, out, "msoa_panel", lambda: st.panel, (), manifest)
    csv_path = finished(spark, out, "msoa_panel_csv", lambda path: sinks.csv_sink(panel, path, order_by=["msoa_code", "year"]))
    manifest.append(("msoa_panel_csv", csv_path))
    edges = _stage(
        spark, out, "queen_neighbours",
        lambda: spatial.queen_neighbours(spatial.boundary_vertices(t.boundaries)), (), manifest,
    )
    ids = t.boundaries.select(F.col("msoa21cd").alias("msoa_code")).distinct()
    _stage(spark, out, "panel_profile", lambda: profile_panel(panel), (), manifest)
    _stage(spark, out, "estimates", lambda: estimate_panel(spark, panel, edges, ids), (), manifest)

    def residual_map():
        ab = jobs.ols_sample(panel)
        fit, ls = models.fe_ols(ab, jobs.OUTCOME, list(jobs.TERMS))
        res = models.residual_frame(ab, ls, fit, jobs.OUTCOME)
        vals = res.groupBy("msoa_code", "year").agg(F.avg("residual").alias("residual")).join(
            ids, "msoa_code", "left_semi"
        )
        top = vals.groupBy("year").agg(F.max(F.abs("residual")).alias("_m"))
        return vals.join(top, "year").select(
            "year", "msoa_code", "residual",
            F.when(F.col("_m") > 0, F.col("residual") / F.col("_m")).otherwise(F.lit(0.0)).alias("scaled"),
        )

    _stage(spark, out, "residual_map", residual_map, (), manifest)
    rows = [(name, path, spark.read.parquet(path).count() if not name.endswith("_csv") else None)
            for name, path in manifest]
    return spark.createDataFrame(rows, "stage string, path string, rows bigint")
