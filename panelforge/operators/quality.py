"""Data-quality checks on the inputs: coverage, consistency and repeats.

Each check returns the offending keys only, so its output stays small even
when the input is large; all are aggregates, anti-joins or full outer joins
on keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions.columns import fiscal_year, trim_code


def registration_sex_check(registrations: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Practice-area-years where the all-sexes count differs from males plus females."""
    g = registrations.groupBy("year", "practice_code", "lsoa_code").agg(
        F.sum(F.when(F.col("sex") == "ALL", F.col("patients"))).alias("all_patients"),
        F.sum(F.when(F.col("sex") == "MALE", F.col("patients"))).alias("male_patients"),
        F.sum(F.when(F.col("sex") == "FEMALE", F.col("patients"))).alias("female_patients"),
    )
    bad = (
        F.col("all_patients").isNull()
        | F.col("male_patients").isNull()
        | F.col("female_patients").isNull()
        | (F.abs(F.col("all_patients") - F.col("male_patients") - F.col("female_patients")) > tolerance)
    )
    return g.where(bad)


def unknown_area_codes(registrations: DataFrame, code_changes: DataFrame, level: str = "LSOA",
                       sex: str = "ALL") -> DataFrame:
    """Registration rows whose area code is not an old code of the level's code changes."""
    known = code_changes.where(F.col("geo_level") == level).select(F.col("old_code").alias("lsoa_code")).distinct()
    return registrations.where(F.col("sex") == sex).join(known, "lsoa_code", "left_anti")


def summarise_unknown_codes(unknown_rows: DataFrame) -> DataFrame:
    return unknown_rows.groupBy("year", "lsoa_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("practice_code").alias("practices"),
        F.sum("patients").alias("patients"),
    )


def practice_year_gaps(registrations: DataFrame, years: tuple[int, int] = (2022, 2025)) -> DataFrame:
    """(practice, year) pairs in the span with no registration rows, for practices seen in the span."""
    present = (
        registrations.where(F.col("year").between(*years)).select("practice_code", "year").distinct()
    )
    practices = present.select("practice_code").distinct()
    grid = practices.select(
        "practice_code", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year")
    ).withColumn("year", F.col("year").cast("int"))
    return grid.join(present, ["practice_code", "year"], "left_anti")


def housing_duplicates(housing: DataFrame) -> DataFrame:
    """(year, geography, area, band) groups with more than one row and how many value variants."""
    triple = F.struct("bp_pre_1900", "bp_1900_1918", "all_properties")
    return (
        housing.groupBy("year", "geography", "ecode", "band")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(triple).alias("variants"))
        .where(F.col("rows") > 1)
    )


def boundary_coverage(boundaries: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """English middle areas without a boundary, and boundaries of areas not in the lookup."""
    lookup = area_lookup.select("msoa21cd").distinct()
    english = lookup.where(F.col("msoa21cd").contains("E"))
    bnd = boundaries.select("msoa21cd").distinct()
    missing = english.join(bnd, "msoa21cd", "left_anti").withColumn("issue", F.lit("no_boundary"))
    extra = bnd.join(lookup, "msoa21cd", "left_anti").withColumn("issue", F.lit("not_in_lookup"))
    return missing.unionByName(extra)


def register_spend_coverage(register: DataFrame, lines: DataFrame, years: tuple[int, int] = (2022, 2025)) -> DataFrame:
    """Practices found in only one of the smoking register and the spending lines, per year."""
    spend = (
        lines.select(fiscal_year("month", *years).alias("year"), trim_code("practice_code").alias("practice_code"))
        .where(F.col("year").isNotNull() & F.col("practice_code").isNotNull())
        .distinct()
        .withColumn("_s", F.lit(True))
    )
    reg = (
        register.select("year", trim_code("practice_code").alias("practice_code"))
        .distinct()
        .withColumn("_r", F.lit(True))
    )
    j = reg.join(spend, ["year", "practice_code"], "full_outer")
    return j.where(F.col("_s").isNull() | F.col("_r").isNull()).select(
        "year",
        "practice_code",
        F.when(F.col("_s").isNull(), F.lit("register_only")).otherwise(F.lit("spending_only")).alias("side"),
    )
