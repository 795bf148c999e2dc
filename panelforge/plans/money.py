"""Jobs that follow the money: where spending goes on its way to the panel, what deliveries change, how prices move."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import fiscal_year
from panelforge.operators import apportion, spending
from panelforge.plans.panel import Study
from panelforge.session import scratch_path
from panelforge.sources import sinks
from panelforge.sources.published import PublishedTables
from panelforge.sources.tables import Tables
from panelforge.streaming.area_spending import AreaSpending

DELIVERY = datetime(2025, 4, 1)


def panel_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The middle-area by year panel, built from published CSV files alone and written as a table."""
    study = Study(spark, folder, tables=PublishedTables(spark, folder))
    return sinks.write_and_read(study.panel, scratch_path(spark, "panel_from_files"))


def area_spend_refresh(spark: SparkSession, base: str, cutoff: datetime = DELIVERY, root: str | None = None) -> DataFrame:
    """What the lines loaded since ``cutoff`` change in the stored spending of each middle area and year.

    The lines loaded before are taken in first, then all others as one
    delivery.  ``root`` keeps practice totals and area amounts; a later call
    with the same folder takes in only lines that are new by then.
    """
    study = Study(spark, base)
    stored = AreaSpending(spark, root or scratch_path(spark, "area_spending"), study.years)
    states = []
    for lines in (study.spend_lines.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")), study.spend_lines):
        stored.refresh(lines, study.registrations, study.code_changes, study.hierarchy)
        states.append(stored.amounts())
    before, after = (s.select("msoa_code", "year", *[F.col(f"msoa_{c}").alias(f"{c}_{when}") for c in apportion.AMOUNTS])
                     for s, when in zip(states, ("before", "after")))
    return after.join(before, ["msoa_code", "year"], "left").select("msoa_code", "year", *[f"{c}_{when}" for c in apportion.AMOUNTS for when in ("before", "after")])


def drug_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Price index of the prescribed drugs, next to the general index that deflates spending."""
    study = Study(spark, base)
    return spending.drug_prices(study.spend_lines, study.prices, study.years)


def spend_trace_to_panel(spark: SparkSession, base: str) -> DataFrame:
    """Each year's cost and items at six stages from raw lines to the panel.

    A fall from one stage to the next is spending lost, a rise is spending
    counted more than once.  Amounts are in the prices of their year.
    """
    study = Study(spark, base)
    lines = spending.once_per_line(study.spend_lines, "month", "actual_cost", "items").select(
        fiscal_year("month", *study.years).alias("year"), F.col("actual_cost").alias("cost"), "items")
    by_area = [F.col("msoa_cost").alias("cost"), F.col("msoa_items").alias("items")]
    stages = {
        "lines": lines,
        "practices": study.practice_totals,
        "old_areas": study.lsoa_spend,
        "new_areas": apportion.amounts_on_new_codes(study.lsoa_spend, study.code_changes),
        "middle_areas": study.msoa_spend.select("year", *by_area),
        "panel": study.panel.select("year", *by_area),
    }
    sums = [df.groupBy("year").agg(F.sum("cost").alias("cost"), F.sum("items").alias("items")).withColumn("stage", F.lit(i))
            for i, df in enumerate(stages.values(), 1)]
    every = spark.createDataFrame([(y, i, name) for y in range(study.years[0], study.years[1] + 1) for i, name in enumerate(stages, 1)],
                                  "year int, stage int, name string")
    return (every.join(reduce(DataFrame.unionByName, sums), ["year", "stage"], "left")
            .select("year", "stage", "name", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("cost", "items")]))
