"""The middle-area by year panel and the lazily built tables that feed it.

:class:`Study` wires the operators together for one data folder.  Each
property is a lazy DataFrame; nothing runs until an action.  Because every
derived table is an attribute, jobs that need several of them (the panel,
the model sample, the reports) share one definition of each step, and
Spark's exchange reuse avoids recomputing a subtree used twice in one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import ratio
from panelforge.operators import apportion, geography, spending
from panelforge.operators.smoking import practice_prevalence
from panelforge.session import materialize
from panelforge.sources.tables import Tables

PANEL_COLUMNS = (
    "msoa_code", "la_code", "year", "msoa_name", "epc_prop_c", "perc_pre_1919",
    "perc_over_65", "total_pop", "pm25", "msoa_smokprev", "msoa_items", "msoa_quantity",
    "msoa_cost", "cost_per_1000head", "items_per_1000head", "quant_per_1000head",
    "deflator", "msoa_cost_real", "cost_per_1000head_real",
)


def build_panel(
    covariates: DataFrame,
    smoking: DataFrame,
    spend: DataFrame,
    prices: DataFrame,
    years: tuple[int, int] = (2022, 2025),
) -> DataFrame:
    """Assemble the 19-column panel.

    ``covariates`` rows within ``years`` are left-joined on (msoa_code, year)
    to the smoking and spending rollups and on year to the price index.
    Fractions are turned into percentages (the energy share keeps its source
    unit), amounts into rates per 1,000 people, and cost into base-year
    prices.  Rows repeat where ``covariates`` repeats.
    """
    cov = covariates.where(F.col("year").between(*years))
    sm = smoking.select(F.col("msoa_code").alias("_sm"), F.col("year").alias("_sy"), "smokprev")
    sp = spend.select(
        F.col("msoa_code").alias("_pm"), F.col("year").alias("_py"), "msoa_items", "msoa_quantity", "msoa_cost"
    )
    pr = prices.select(F.col("year").alias("_ry"), "deflator", "to_2025")
    j = cov.join(sm, cov["msoa_code"].eqNullSafe(sm["_sm"]) & cov["year"].eqNullSafe(sm["_sy"]), "left")
    j = j.join(sp, j["msoa_code"].eqNullSafe(sp["_pm"]) & j["year"].eqNullSafe(sp["_py"]), "left")
    j = j.join(F.broadcast(pr), j["year"].eqNullSafe(pr["_ry"]), "left")

    def per_head(c: str):
        return ratio(F.col(c), F.col("total_pop")) * 1000

    out = j.select(
        "msoa_code", "la_code", "year", "msoa_name", "epc_prop_c",
        (F.col("pre1919_share") * 100).alias("perc_pre_1919"),
        (F.col("perc_over_65") * 100).alias("perc_over_65"),
        "total_pop", "pm25",
        (F.col("smokprev") * 100).alias("msoa_smokprev"),
        "msoa_items", "msoa_quantity", "msoa_cost",
        per_head("msoa_cost").alias("cost_per_1000head"),
        per_head("msoa_items").alias("items_per_1000head"),
        per_head("msoa_quantity").alias("quant_per_1000head"),
        "deflator",
        (F.col("msoa_cost") * F.col("to_2025")).alias("msoa_cost_real"),
        (per_head("msoa_cost") * F.col("to_2025")).alias("cost_per_1000head_real"),
    )
    return out.select(*PANEL_COLUMNS)


class Study:
    """All derived tables of the study for one input folder, built lazily."""

    def __init__(self, spark: SparkSession, base: str, years: tuple[int, int] = (2022, 2025), tables: Tables | None = None):
        self.spark = spark
        self.base = base
        self.tables = tables or Tables(spark, base)
        self.years = years

    # -- inputs -----------------------------------------------------------
    @cached_property
    def spend_lines(self) -> DataFrame:
        return self.tables.spend_lines

    @cached_property
    def registrations(self) -> DataFrame:
        return self.tables.registrations

    @cached_property
    def code_changes(self) -> DataFrame:
        return self.tables.code_changes

    # -- spending ---------------------------------------------------------
    @cached_property
    def practice_totals(self) -> DataFrame:
        return spending.practice_year_totals(self.spend_lines, *self.years)

    # -- practices to small areas -----------------------------------------
    @cached_property
    def shares(self) -> DataFrame:
        return apportion.registration_shares(self.registrations)

    @cached_property
    def prevalence(self) -> DataFrame:
        return practice_prevalence(self.tables.smoking_register)

    @cached_property
    def lsoa_spend(self) -> DataFrame:
        return apportion.apportion_amounts(self.shares, self.practice_totals)

    @cached_property
    def lsoa_smoking(self) -> DataFrame:
        return apportion.apportion_rate(self.shares, self.prevalence)

    # -- geography ----------------------------------------------------------
    @cached_property
    def hierarchy(self) -> DataFrame:
        return geography.lsoa_modal_hierarchy(self.tables.get("area_lookup", with_order=True))

    @cached_property
    def authority(self) -> DataFrame:
        return geography.msoa_modal_authority(self.hierarchy)

    @cached_property
    def msoa_spend(self) -> DataFrame:
        return apportion.rollup_amounts(self.lsoa_spend, self.code_changes, self.hierarchy, years=self.years)

    @cached_property
    def msoa_spend_conserving(self) -> DataFrame:
        return apportion.rollup_amounts(
            self.lsoa_spend, self.code_changes, self.hierarchy, conserve=True, years=self.years
        )

    @cached_property
    def msoa_smoking(self) -> DataFrame:
        return apportion.rollup_rate(self.lsoa_smoking, self.code_changes, self.hierarchy)

    @cached_property
    def epc(self) -> DataFrame:
        return geography.epc_rebase(self.tables.energy_ratings, self.code_changes)

    @cached_property
    def pre1919(self) -> DataFrame:
        return geography.pre1919_share(self.tables.housing_age, self.code_changes)

    @cached_property
    def population(self) -> DataFrame:
        return geography.population_stack(self.tables.population)

    @cached_property
    def pm25_series(self) -> DataFrame:
        return geography.authority_pm25_series(self.tables.air_quality, self.code_changes)

    @cached_property
    def covariates(self) -> DataFrame:
        return geography.area_covariates(
            self.epc, self.population, self.pre1919, self.authority, self.pm25_series
        )

    @cached_property
    def prices(self) -> DataFrame:
        return geography.price_index_years(self.tables.get("price_index", with_order=True))

    # -- the panel ------------------------------------------------------------
    @cached_property
    def panel(self) -> DataFrame:
        return build_panel(self.covariates, self.msoa_smoking, self.msoa_spend, self.prices, self.years)


def stored_panel(spark: SparkSession, base: str, years: tuple[int, int] = (2022, 2025)) -> DataFrame:
    """The panel of the tables now in ``base``, built once and checkpointed.

    Building it scans every spending line, while the panel itself has one row
    per area and year, so a job that reads it several times reads this copy.
    Each call builds anew: inputs that changed since are never missed.
    """
    return materialize(Study(spark, base, years).panel)
