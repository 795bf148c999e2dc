"""Jobs that ask how much the fixed-effects finding depends on single areas and on its assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators import models, robustness, spatial
from panelforge.plans.jobs import OUTCOME, TERMS, log_sample, ols_sample
from panelforge.plans.panel import stored_panel
from panelforge.session import materialize
from panelforge.sources.tables import Tables


def leave_one_area_out(spark: SparkSession, base: str) -> DataFrame:
    """The energy-rating effect on spending, estimated again without each middle area in turn."""
    rows = materialize(models.model_rows(stored_panel(spark, base), [OUTCOME, *TERMS]))
    return robustness.leave_one_out(rows, OUTCOME, list(TERMS))


def error_grouping_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Standard errors of the spending regression with errors related within authorities, within areas or between neighbours."""
    edges = materialize(spatial.queen_neighbours(spatial.boundary_vertices(Tables(spark, base).boundaries)))
    rows = robustness.standard_errors_by_grouping(ols_sample(stored_panel(spark, base)), OUTCOME, list(TERMS), edges)
    return spark.createDataFrame(rows, "grouping string, term string, estimate double, std_error double")


def fixed_vs_random_effects(spark: SparkSession, base: str) -> DataFrame:
    """Whether area effects may be treated as random; a small p-value speaks against it."""
    row = robustness.fixed_or_random(ols_sample(stored_panel(spark, base)), OUTCOME, list(TERMS))
    return spark.createDataFrame([row], "statistic double, df int, p_value double")


def functional_form_test(spark: SparkSession, base: str) -> DataFrame:
    """Whether spending fits better in levels or in logarithms: powers of the fitted values should add nothing."""
    panel = stored_panel(spark, base)
    rows = [(name, *robustness.functional_form(sample(panel), OUTCOME, list(TERMS))) for name, sample in (("level", ols_sample), ("log", log_sample))]
    return spark.createDataFrame(rows, "outcome string, statistic double, df1 int, df2 bigint, p_value double")
