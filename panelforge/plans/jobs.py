"""Runnable jobs: each takes a session and an input folder and returns a DataFrame.

These are the library's entry points.  A job reads the input tables of one
folder (``<folder>/<table>.parquet``), builds its plan from the operators and
returns the result lazily, except where the job's purpose is to write a
table (then it writes under the session's checkpoint folder and returns the
written table) or to estimate a model (then the small result rows are built
from a few aggregates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import ratio, trim_code
from panelforge.operators import apportion, geography, models, profile, quality, spatial, spending
from panelforge.operators.smoking import practice_prevalence
from panelforge.plans.panel import Study, stored_panel
from panelforge.session import materialize, scratch_path
from panelforge.sources import files, remote, sinks
from panelforge.sources.tables import Tables

# Variables of the study's models: outcome, exposure, instrument and controls.
OUTCOME = "cost_per_1000head_real"
EXPOSURE = "epc_prop_c"
INSTRUMENT = "perc_pre_1919"
CONTROLS = ("msoa_smokprev", "perc_over_65", "pm25")
TERMS = (EXPOSURE, *CONTROLS)


# -- spending lines -------------------------------------------------------------


def practice_fiscal_year_spend(spark: SparkSession, base: str) -> DataFrame:
    """Strict spending totals per practice and fiscal year, written as a table."""
    totals = spending.practice_year_totals(Tables(spark, base).spend_lines)
    return sinks.write_and_read(totals, scratch_path(spark, "practice_year_spend"))


def extract_practice_year_spend(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Strict spending totals per practice and fiscal year, read straight from the monthly CSV extracts.

    The extracts are scanned once with declared types and totalled by the
    same operator as the Parquet job, so both give the same table.
    """
    return spending.practice_year_totals(files.read_spending_extracts(spark, folder, pattern))


def fetched_practice_totals(spark: SparkSession, url_template: str, codes: list[str], months: list[str]) -> DataFrame:
    """Fetch the extract of every drug code and month from a service and total them per code and practice."""
    return spending.fetched_practice_totals(remote.fetch_extract_grid(spark, url_template, codes, months))


def spend_line_quarantine(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Validate lines in one pass: write clean and quarantined lines, return the quarantine.

    The curated lines are written once, partitioned by status and fiscal
    year: ``<root>/status=clean`` is the clean-lines table (no quarantined
    id) and ``<root>/status=quarantine`` the quarantine table.  The result
    reads back only the quarantine partition.  The write keeps the
    partitioning of the de-duplication shuffle: each task writes at most one
    file per (status, year), and no task receives a whole year's lines, as a
    repartition by the partition columns would cause.
    """
    root = root or scratch_path(spark, "validated_lines")
    checked = spending.validated_lines(Tables(spark, base).spend_lines)
    sinks.write_table(checked, root, partition_by=["status", "year"])
    stored = spark.read.parquet(root)
    return stored.where(F.col("status") == "quarantine").select("line_id", "reason")


def bnf_chapter_fiscal_spend(spark: SparkSession, base: str) -> DataFrame:
    """Lines and spending per drug section (leading characters of the drug code) and fiscal year."""
    return spending.section_year_spend(Tables(spark, base).spend_lines)


def ccg_fiscal_spend(spark: SparkSession, base: str) -> DataFrame:
    """Spending and number of distinct practices per commissioning group and fiscal year."""
    return spending.ccg_year_spend(Tables(spark, base).spend_lines)


def top_practices_by_cost(spark: SparkSession, base: str) -> DataFrame:
    """The ten practices with the highest total cost in each fiscal year (a top-k report)."""
    return spending.top_practices(Tables(spark, base).spend_lines, n=10)


def late_line_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per month: lines, lines that arrived late and the longest load delay."""
    return spending.late_line_profile(Tables(spark, base).spend_lines)


def approx_distinct_practices_month(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct practices per month (HyperLogLog++ sketch)."""
    return spending.approx_distinct_practices_month(Tables(spark, base).spend_lines)


def approx_cost_quantiles_bnf(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of line cost per drug presentation (mergeable sketches)."""
    return spending.approx_cost_quantiles(Tables(spark, base).spend_lines)


def spend_lines_curated(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load lines once each into a year-partitioned table; a re-run adds only unseen ids."""
    from panelforge.streaming.merge import append_unseen_lines

    target = target or scratch_path(spark, "curated_lines")
    append_unseen_lines(spark, Tables(spark, base).spend_lines, target)
    return spark.read.parquet(target).select(*spending.curate_lines(Tables(spark, base).spend_lines).columns)


def _totals_in_span(t: Tables, years=(2022, 2025)) -> DataFrame:
    totals = spending.practice_year_totals(t.spend_lines)
    return totals.where(F.col("year").between(*years) & F.col("practice_code").isNotNull())


def lost_spend_report(spark: SparkSession, base: str) -> DataFrame:
    """Practice-years with spending but no registrations, whose spending reaches no area."""
    t = Tables(spark, base)
    regs = t.registrations.select(trim_code("practice_code").alias("practice_code"), "year").distinct()
    return _totals_in_span(t).join(regs, ["practice_code", "year"], "left_anti").select(
        "practice_code", "year", "cost", "items", "quantity"
    )


def spend_per_registered_patient(spark: SparkSession, base: str) -> DataFrame:
    """Practice-year spending divided by the practice's registered patients (all sexes)."""
    t = Tables(spark, base)
    pats = (
        t.registrations.where(F.col("sex") == "ALL")
        .groupBy(trim_code("practice_code").alias("practice_code"), "year")
        .agg(F.sum("patients").alias("patients"))
    )
    j = _totals_in_span(t).join(pats, ["practice_code", "year"], "left")
    return j.select(
        "practice_code", "year", "cost", "patients", ratio(F.col("cost"), F.col("patients")).alias("cost_per_patient")
    )


def deflate_practice_spend(spark: SparkSession, base: str) -> DataFrame:
    """Practice-year spending restated in 2024-25 prices with the price index."""
    t = Tables(spark, base)
    totals = spending.practice_year_totals(t.spend_lines).where(F.col("year").between(2022, 2025))
    prices = geography.price_index_years(t.get("price_index", with_order=True))
    return totals.join(F.broadcast(prices.select("year", "to_2025")), "year").select(
        "practice_code", "year", "cost", (F.col("cost") * F.col("to_2025")).alias("cost_real")
    )


def smoking_spend_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Practices found in only one of the smoking register and the spending lines, per year."""
    t = Tables(spark, base)
    return quality.register_spend_coverage(t.smoking_register, t.spend_lines)


# -- registrations and practices -------------------------------------------------


def registration_shares(spark: SparkSession, base: str) -> DataFrame:
    """Share of each practice's registered patients living in each small area, per year."""
    return apportion.registration_shares(Tables(spark, base).registrations)


def registration_sex_check(spark: SparkSession, base: str) -> DataFrame:
    """Practice-area-years whose all-sexes count differs from male plus female."""
    return quality.registration_sex_check(Tables(spark, base).registrations)


def registrations_unknown_codes(spark: SparkSession, base: str) -> DataFrame:
    """Write the registration rows whose area code will be lost; return their summary."""
    t = Tables(spark, base)
    rows = quality.unknown_area_codes(t.registrations, t.code_changes)
    written = sinks.write_and_read(rows, scratch_path(spark, "unknown_code_registrations"))
    return quality.summarise_unknown_codes(written)


def registrations_practice_gaps(spark: SparkSession, base: str) -> DataFrame:
    """(practice, year) pairs in the study span with no registration rows, for practices seen in the span."""
    return quality.practice_year_gaps(Tables(spark, base).registrations)


def practice_smoking_prevalence(spark: SparkSession, base: str) -> DataFrame:
    """Smokers over list size per practice and year, with list sizes parsed from text."""
    return practice_prevalence(Tables(spark, base).smoking_register)


def lsoa_smoking_apportion(spark: SparkSession, base: str) -> DataFrame:
    """Practice smoking prevalence spread to small areas by registration share."""
    return Study(spark, base).lsoa_smoking


def lsoa_smoking_patient_weighted(spark: SparkSession, base: str) -> DataFrame:
    """Small-area smoking prevalence as a patient-weighted mean of practice prevalence."""
    st = Study(spark, base)
    return apportion.apportion_rate(st.shares, st.prevalence, weighting="patients")


def lsoa_spend_apportion(spark: SparkSession, base: str) -> DataFrame:
    """Practice spending spread to small areas (2011 codes) by registration share, per fiscal year."""
    return Study(spark, base).lsoa_spend.select("lsoa_code", "year", "items", "quantity", "cost")


def msoa_spend_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Small-area spending carried through the code changes to 2021 middle areas, as the study totals it."""
    return Study(spark, base).msoa_spend


def msoa_spend_rollup_conserving(spark: SparkSession, base: str) -> DataFrame:
    """The same roll-up with split areas sharing their amount equally, so totals are conserved."""
    return Study(spark, base).msoa_spend_conserving


def msoa_smoking_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Small-area prevalence carried to 2021 middle areas as patient-weighted means."""
    return Study(spark, base).msoa_smoking


# -- geography and area measures -------------------------------------------------


def lsoa_modal_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Each 2021 small area's most frequent middle area and authority in the output-area lookup."""
    return Study(spark, base).hierarchy


def msoa_modal_authority(spark: SparkSession, base: str) -> DataFrame:
    """Each English middle area's most frequent authority, one vote per small area."""
    return Study(spark, base).authority


def area_lookup_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Output areas whose middle area or authority differs from their small area's modal one."""
    st = Study(spark, base)
    return geography.lookup_disagreements(st.tables.area_lookup, st.hierarchy)


def code_succession_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every area code linked to its final successor through chains of code changes."""
    return geography.code_succession_closure(Tables(spark, base).code_changes)


def epc_rebase_2021(spark: SparkSession, base: str) -> DataFrame:
    """Energy-rating shares moved from 2011 to 2021 middle areas (merges averaged, splits copied)."""
    return Study(spark, base).epc


def pre1919_stock_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of dwellings built before 1919 per middle area and year, from all-band rows."""
    return Study(spark, base).pre1919


def population_stack(spark: SparkSession, base: str) -> DataFrame:
    """Population and over-65 share per middle area and year, stacked over the years."""
    return Study(spark, base).population


def authority_pm25_series(spark: SparkSession, base: str) -> DataFrame:
    """Fine-particle pollution per English authority and year, abolished codes mapped to successors."""
    return Study(spark, base).pm25_series


def authority_pm25_collapsed(spark: SparkSession, base: str) -> DataFrame:
    """The pollution series averaged to one value per authority and year."""
    return geography.authority_pm25_collapsed(Study(spark, base).pm25_series)


def area_covariates(spark: SparkSession, base: str) -> DataFrame:
    """Energy ratings joined with housing age, population and the authority's pollution per middle area-year."""
    return Study(spark, base).covariates


def price_index_years(spark: SparkSession, base: str) -> DataFrame:
    """The price index labelled with fiscal years, with the factor that restates each year in 2024-25 prices."""
    return Study(spark, base).prices


def housing_duplicate_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Housing-age rows repeated for one area, year and band with differing values."""
    return quality.housing_duplicates(Tables(spark, base).housing_age)


def boundary_coverage(spark: SparkSession, base: str) -> DataFrame:
    """English middle areas without a boundary, and boundaries of areas not in the lookup."""
    t = Tables(spark, base)
    return quality.boundary_coverage(t.boundaries, t.area_lookup)


# -- the panel and its profile ------------------------------------------------------


def msoa_panel(spark: SparkSession, base: str, csv_path: str | None = None) -> DataFrame:
    """Assemble the panel, write it as a table and export it as CSV; return the table."""
    panel = _panel(spark, base)
    written = sinks.write_and_read(panel, scratch_path(spark, "msoa_panel"))
    sinks.csv_sink(written, csv_path or scratch_path(spark, "msoa_panel_csv"), order_by=["msoa_code", "year"])
    return written


def panel_csv_round_trip(spark: SparkSession, base: str, csv_path: str | None = None) -> DataFrame:
    """Export the panel as CSV and read the export back with the panel's declared types.

    The diagnostics read the panel from its CSV export, so the export must
    carry every value: missing values travel as ``NA``, codes stay text and
    numbers come back as the same doubles.  The result equals the panel.
    """
    panel = _panel(spark, base)
    written = sinks.write_and_read(panel, scratch_path(spark, "msoa_panel"))
    path = csv_path or scratch_path(spark, "msoa_panel_csv")
    sinks.csv_sink(written, path, order_by=["msoa_code", "year"])
    return sinks.read_csv_export(spark, path, written.schema)


def _panel(spark: SparkSession, base: str) -> DataFrame:
    return stored_panel(spark, base)


def panel_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Panel (area, year) keys that occur more than once."""
    return profile.duplicate_keys(_panel(spark, base))


def panel_balance(spark: SparkSession, base: str) -> DataFrame:
    """Number of areas by how many years each appears in the panel."""
    return profile.panel_balance(_panel(spark, base))


def panel_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per panel column."""
    return profile.null_profile(_panel(spark, base))


def within_variation(spark: SparkSession, base: str) -> DataFrame:
    """Standard deviation, mean and range of the energy rating within each area over the years."""
    return profile.within_variation(_panel(spark, base), EXPOSURE)


def within_variation_summary(
    spark: SparkSession, base: str, excluded: tuple[str, ...] = ("E02005646",), threshold: float = 0.01
) -> DataFrame:
    """How much the energy rating varies within areas over the years, leaving out named areas.

    The fixed-effects models learn only from this variation.
    """
    return profile.within_variation_summary(_panel(spark, base), EXPOSURE, excluded, threshold)


def dispersion_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Variance over mean of real cost per 1,000 people, and its inverse."""
    return profile.dispersion_ratio(_panel(spark, base), OUTCOME)


def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    """Minimum, quartiles, mean, maximum and missing count of the energy rating."""
    return profile.numeric_summary(_panel(spark, base), EXPOSURE)


def share_below(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    """Share of non-missing energy ratings below a threshold."""
    return profile.share_below(_panel(spark, base), EXPOSURE, threshold)


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations of the model variables on rows complete in all of them."""
    return profile.correlation_matrix(_panel(spark, base), [OUTCOME, EXPOSURE, INSTRUMENT, *CONTROLS])


def histogram_auto(spark: SparkSession, base: str) -> DataFrame:
    """Counts of real cost per 1,000 in about log2(n) + 1 bins with round edges."""
    return profile.histogram_auto(_panel(spark, base), OUTCOME)


def histogram_faceted(spark: SparkSession, base: str) -> DataFrame:
    """Counts of real cost per 1,000, raw and logged, in 60 bins per year on shared edges."""
    return profile.histogram_faceted(_panel(spark, base), OUTCOME)


def scatter_bins(spark: SparkSession, base: str) -> DataFrame:
    """A two-dimensional count grid of energy rating against real cost per 1,000."""
    return profile.scatter_bins(_panel(spark, base), EXPOSURE, OUTCOME)


# -- models ------------------------------------------------------------------------


def _absorbed(panel: DataFrame, cols, log_outcome: bool = False, interact_years: bool = False) -> models.Absorbed:
    rows = models.model_rows(panel, cols, log_outcome=OUTCOME if log_outcome else None)
    extra = None
    if interact_years:
        rows = materialize(rows)
        levels = sorted(r[0] for r in rows.select("year").distinct().collect())
        extra = {f"z_y{lv}": F.col(INSTRUMENT) * (F.col("year") == lv).cast("double") for lv in levels}
    return models.absorb_effects(rows, cols, extra_dummies=extra)


def ols_sample(panel: DataFrame) -> models.Absorbed:
    """Model rows of the levels regression, with both effects absorbed."""
    return _absorbed(panel, [OUTCOME, *TERMS])


def absorb_effects(spark: SparkSession, base: str) -> DataFrame:
    """Model columns with area and year effects removed (the inputs of the fixed-effects fits)."""
    ab = ols_sample(_panel(spark, base))
    names = {OUTCOME: "y_tilde", EXPOSURE: "epc_tilde", "msoa_smokprev": "smokprev_tilde",
             "perc_over_65": "over65_tilde", "pm25": "pm25_tilde"}
    return ab.df.select("msoa_code", "year", *[ab.tilde(c).alias(n) for c, n in names.items()])


def _fe_ols(spark: SparkSession, base: str):
    ab = ols_sample(_panel(spark, base))
    fit, ls = models.fe_ols(ab, OUTCOME, list(TERMS))
    return ab, fit, ls


def fe_ols(spark: SparkSession, base: str) -> DataFrame:
    """Real cost per 1,000 on energy rating and controls with two-way effects; errors clustered by authority."""
    _, fit, _ = _fe_ols(spark, base)
    return models.coef_frame(spark, fit)


def cluster_vcov_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The clustered covariance matrix of the fixed-effects fit, as (term, term, value) rows."""
    _, fit, _ = _fe_ols(spark, base)
    return models.vcov_frame(spark, fit)


def fe_ols_fit_stats(spark: SparkSession, base: str) -> DataFrame:
    """Observations, groups, residual sum of squares, RMSE and R-squared measures of the fixed-effects fit."""
    ab, fit, ls = _fe_ols(spark, base)
    return spark.createDataFrame([models.fit_stats(ab, ls, fit, OUTCOME)], models.FIT_STATS_SCHEMA)


def model_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Fitted value and residual for every row of the fixed-effects fit."""
    ab, fit, ls = _fe_ols(spark, base)
    return models.residual_frame(ab, ls, fit, OUTCOME)


def first_stage(spark: SparkSession, base: str) -> DataFrame:
    """Energy rating on the pre-1919 housing share and controls, with two-way effects."""
    ab = _absorbed(_panel(spark, base), [EXPOSURE, INSTRUMENT, *CONTROLS])
    fit, _ = models.fe_ols(ab, EXPOSURE, [INSTRUMENT, *CONTROLS])
    return models.coef_frame(spark, fit)


def _iv(panel: DataFrame, interacted: bool):
    ab = _absorbed(panel, [OUTCOME, *TERMS, INSTRUMENT], log_outcome=True, interact_years=interacted)
    instruments = [c for c in ab.cols if c.startswith("z_y")] if interacted else [INSTRUMENT]
    return ab, models.fe_iv(ab, OUTCOME, EXPOSURE, list(CONTROLS), instruments)


def fe_iv(spark: SparkSession, base: str) -> DataFrame:
    """Two-stage least squares of log cost with the pre-1919 share instrumenting the energy rating."""
    _, iv = _iv(_panel(spark, base), False)
    return models.coef_frame(spark, iv.fit)


def fe_iv_interacted(spark: SparkSession, base: str) -> DataFrame:
    """The same with one instrument per year (the share interacted with year indicators)."""
    _, iv = _iv(_panel(spark, base), True)
    return models.coef_frame(spark, iv.fit)


def first_stage_f(spark: SparkSession, base: str) -> DataFrame:
    """F statistic of the excluded instruments in both instrumental-variable fits."""
    panel = _panel(spark, base)
    rows = []
    for name, inter in (("fe_iv", False), ("fe_iv_interacted", True)):
        ab, iv = _iv(panel, inter)
        rows.append((name, *models.first_stage_f(iv, EXPOSURE, ab)))
    return spark.createDataFrame(rows, "model string, f_stat double, df1 int, df2 bigint, p_value double")


def wu_hausman(spark: SparkSession, base: str) -> DataFrame:
    """Wu-Hausman test of whether the energy rating is endogenous."""
    ab, iv = _iv(_panel(spark, base), False)
    return spark.createDataFrame(
        [models.wu_hausman(iv, OUTCOME, EXPOSURE, ab)], "statistic double, df1 int, df2 bigint, p_value double"
    )


def log_sample(panel: DataFrame) -> models.Absorbed:
    """Model rows with spending, its logarithm as outcome, with both effects absorbed."""
    return _absorbed(panel, [OUTCOME, *TERMS], log_outcome=True)


def dummy_ols(spark: SparkSession, base: str) -> DataFrame:
    """Log cost on the regressors with area and year indicators and classical errors."""
    ab = log_sample(_panel(spark, base))
    fit, _ = models.fe_ols(ab, OUTCOME, list(TERMS), se="classical")
    return models.coef_frame(spark, fit)


def vif(spark: SparkSession, base: str) -> DataFrame:
    """Variance inflation factor of each regressor in the indicator model."""
    ab = log_sample(_panel(spark, base))
    return spark.createDataFrame(models.vif(ab, list(TERMS)), "term string, vif double")


def _bg(spark: SparkSession, base: str, within: bool) -> DataFrame:
    rows = models.model_rows(_panel(spark, base), [OUTCOME, *TERMS])
    res = models.breusch_godfrey(rows, OUTCOME, list(TERMS), within_unit=within)
    return spark.createDataFrame([res], "statistic double, df int, p_value double")


def serial_correlation_bg(spark: SparkSession, base: str) -> DataFrame:
    """Breusch-Godfrey test for serial correlation on the stacked panel."""
    return _bg(spark, base, False)


def serial_correlation_within_unit(spark: SparkSession, base: str) -> DataFrame:
    """Breusch-Godfrey test with lags taken within each area only."""
    return _bg(spark, base, True)


# -- spatial -------------------------------------------------------------------------


def boundary_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One row per boundary point: area, polygon part, ring, position and coordinates."""
    return spatial.boundary_vertices(Tables(spark, base).boundaries)


def _edges(t: Tables) -> DataFrame:
    return spatial.queen_neighbours(spatial.boundary_vertices(t.boundaries))


def queen_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of areas whose boundaries share a vertex (queen contiguity)."""
    return _edges(Tables(spark, base))


def boundary_layer_neighbours(spark: SparkSession, paths: str, id_property: str = "msoa21cd") -> DataFrame:
    """Queen-contiguity pairs of a boundary layer published as GeoJSON lines.

    The features are parsed by Spark's JSON reader and go through the same
    vertex grid join as the Parquet boundaries, so the pairs are the same.
    """
    layer = files.read_boundaries_geojson(spark, paths, id_property)
    return spatial.queen_neighbours(spatial.boundary_vertices(layer, id_col=id_property), id_col=id_property)


def spatial_weights(spark: SparkSession, base: str) -> DataFrame:
    """Row-standardised neighbour weights (1 / number of neighbours)."""
    return spatial.row_standardised(_edges(Tables(spark, base)))


def neighbour_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected components of the neighbour graph, with their sizes."""
    t = Tables(spark, base)
    edges = materialize(_edges(t))
    return spatial.connected_components(t.boundaries, edges)


def spatial_lag(spark: SparkSession, base: str) -> DataFrame:
    """Mean real cost per 1,000 of each area's neighbours in the same year."""
    values = (
        _panel(spark, base).where(F.col(OUTCOME).isNotNull())
        .groupBy("msoa_code", "year")
        .agg(F.avg(OUTCOME).alias("value"))
    )
    return spatial.spatial_lag(values, _edges(Tables(spark, base)))


def residual_values(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(per area-year mean fe_ols residual limited to areas with a boundary, neighbour edges)."""
    ab, fit, ls = _fe_ols(spark, base)
    res = models.residual_frame(ab, ls, fit, OUTCOME)
    t = Tables(spark, base)
    bnd = t.boundaries.select(F.col("msoa21cd").alias("msoa_code")).distinct()
    values = (
        res.groupBy("msoa_code", "year").agg(F.avg("residual").alias("value")).join(bnd, "msoa_code", "left_semi")
    )
    return materialize(values), materialize(_edges(t))


def morans_i(spark: SparkSession, base: str) -> DataFrame:
    """Moran's I of the fixed-effects residuals per year, with its normal-approximation test."""
    values, edges = residual_values(spark, base)
    return spatial.with_p_values(spatial.morans_i(values, edges))


def morans_i_permutation(spark: SparkSession, base: str) -> DataFrame:
    """Moran's I of the residuals per year with a 999-permutation p-value."""
    values, edges = residual_values(spark, base)
    return spatial.morans_i_permutation(values, edges)


def residual_map_table(spark: SparkSession, base: str) -> DataFrame:
    """Residual per area and year scaled to [-1, 1] for a diverging map."""
    values, _ = residual_values(spark, base)
    top = values.groupBy("year").agg(F.max(F.abs("value")).alias("_m"))
    return values.join(top, "year").select(
        "year",
        "msoa_code",
        F.col("value").alias("residual"),
        F.when(F.col("_m") > 0, F.col("value") / F.col("_m")).otherwise(F.lit(0.0)).alias("scaled"),
    )



# -- incremental loads -----------------------------------------------------------------


def practice_month_spend_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge lines into monthly totals per practice and drug code, one load year at a time.

    Merging the same lines again changes nothing.  The commit log records the last ``loaded_at`` merged.
    """
    from panelforge.streaming.merge import MONTH_KEYS, merge_in_load_batches, skip_null_view

    root = root or scratch_path(spark, "practice_month_totals")
    lines = Tables(spark, base).spend_lines
    table = merge_in_load_batches(spark, lines, root, MONTH_KEYS, period="year")
    return skip_null_view(table.totals(), MONTH_KEYS)
