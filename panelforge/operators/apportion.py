"""Apportion practice-level measures to the small areas their patients live in.

A practice's registrations form a weighted bipartite graph between practices
and 2011 small areas (LSOAs).  Amounts (spending) are spread over the edges
by each area's share of the practice's patients; rates (smoking prevalence)
are carried along the same edges.  Areas are then moved from 2011 to 2021
codes through the many-to-many code-change table and rolled up to middle
areas (MSOAs).

Every step is a join plus an aggregate keyed by (area, year) or
(practice, year).  Per-practice totals are computed with an aggregate and
joined back rather than with a window, so a practice serving a third of all
patients is summed by every task in parallel; the joined side is one row per
practice and year, which adaptive execution broadcasts at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions.aggregates import all_present, strict_avg, strict_sum
from panelforge.functions.columns import contains_english, trim_code

AMOUNTS = ("items", "quantity", "cost")


def registration_shares(registrations: DataFrame, sex: str = "ALL") -> DataFrame:
    """Share of each practice's registered patients living in each small area, per year.

    One output row per input row of the chosen sex; a practice listing an
    area twice keeps both rows.  share is NULL when the practice-year total
    is 0 or any of its patient counts is NULL.
    """
    regs = registrations.where(F.col("sex") == sex).select(
        "year", "practice_code", "lsoa_code", "patients"
    )
    totals = regs.groupBy(F.col("year").alias("_y"), F.col("practice_code").alias("_p")).agg(
        strict_sum("patients").alias("_total")
    )
    joined = regs.join(
        totals,
        regs["year"].eqNullSafe(totals["_y"]) & regs["practice_code"].eqNullSafe(totals["_p"]),
        "left",
    )
    share = F.when(F.col("_total") != 0, F.col("patients") / F.col("_total"))
    return joined.select("year", "practice_code", "lsoa_code", "patients", share.alias("share"))


def _attach_practice_values(shares: DataFrame, values: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join per-practice-year values onto share rows; missing values count as 0."""
    v = values.select(
        trim_code("practice_code").alias("_pc"), F.col("year").alias("_yr"), *cols
    )
    j = shares.join(
        v,
        (trim_code(shares["practice_code"]).eqNullSafe(v["_pc"])) & (shares["year"].eqNullSafe(v["_yr"])),
        "left",
    ).drop("_pc", "_yr")
    return j.fillna(0.0, subset=cols)


def apportion_amounts(shares: DataFrame, totals: DataFrame, amounts=AMOUNTS) -> DataFrame:
    """Spread each practice's yearly amounts over its small areas by share.

    ``totals`` has one row per (practice_code, year) with the amount columns.
    Spending of practices without registrations is lost (it meets no share
    row); a missing amount counts as 0.  Per (lsoa_code, year) each amount is
    sum(amount * share), NULL if any share in the group is NULL.
    """
    cols = list(amounts)
    j = _attach_practice_values(shares, totals, cols)
    return j.groupBy("lsoa_code", "year").agg(
        *[F.when(all_present("share"), F.sum(F.col(c) * F.col("share"))).alias(c) for c in cols]
    )


def apportion_rate(shares: DataFrame, rates: DataFrame, rate: str = "prevalence", weighting: str = "share") -> DataFrame:
    """Carry a practice rate to small areas.

    ``weighting='share'`` gives sum(rate * share) per area, where the weights
    sum to 1 per practice rather than per area (the study's definition).
    ``weighting='patients'`` gives the patient-weighted mean
    sum(rate * patients) / sum(patients).  Missing rates count as 0.
    """
    j = _attach_practice_values(shares, rates.withColumnRenamed(rate, "_rate"), ["_rate"])
    g = j.groupBy("lsoa_code", "year")
    if weighting == "share":
        return g.agg(
            F.when(all_present("share"), F.sum(F.col("_rate") * F.col("share"))).alias("smok_rate"),
            strict_sum("patients").alias("patients"),
        )
    if weighting == "patients":
        num = F.sum(F.col("_rate") * F.col("patients"))
        den = F.sum("patients")
        return g.agg(
            F.when(all_present("patients") & (den != 0), num / den).alias("smok_rate"),
            strict_sum("patients").alias("patients"),
        )
    raise ValueError(f"unknown weighting {weighting!r}")


def level_links(code_changes: DataFrame, level: str) -> DataFrame:
    """(old_code, new_code) rows of one geography level, repeats kept."""
    return code_changes.where(F.col("geo_level") == level).select("old_code", "new_code")


def _to_msoa(df: DataFrame, hierarchy: DataFrame, code: str = "new_code") -> DataFrame:
    h = hierarchy.select(F.col("lsoa21cd").alias("_lsoa"), F.col("msoa21cd").alias("msoa_code"))
    return df.join(h, df[code].eqNullSafe(h["_lsoa"]), "left").drop("_lsoa")


def amounts_on_new_codes(lsoa_amounts: DataFrame, code_changes: DataFrame, conserve: bool = False, amounts=AMOUNTS) -> DataFrame:
    """Apportioned amounts per 2021 small area and year (see :func:`rollup_amounts`)."""
    cols = list(amounts)
    links = level_links(code_changes, "LSOA")
    if conserve:
        links = links.distinct()
        fan = links.groupBy("old_code").agg(F.count(F.lit(1)).alias("_fan"))
        links = links.join(fan, "old_code")
    j = lsoa_amounts.join(links, lsoa_amounts["lsoa_code"] == links["old_code"], "inner")
    if conserve:
        return j.groupBy("new_code", "year").agg(*[strict_sum(F.col(c) / F.col("_fan")).alias(c) for c in cols])
    n = F.count(F.lit(1))
    return j.groupBy("new_code", "year").agg(*[(strict_sum(c) * n).alias(c) for c in cols])


def rollup_amounts(
    lsoa_amounts: DataFrame,
    code_changes: DataFrame,
    hierarchy: DataFrame,
    conserve: bool = False,
    years: tuple[int, int] = (2022, 2025),
    amounts=AMOUNTS,
) -> DataFrame:
    """Carry apportioned amounts from 2011 small areas to 2021 middle areas.

    Default (the study's arithmetic): per (new_code, year) each amount is
    (sum of joined amounts) x (number of joined rows), so a merge of m old
    areas counts m times and a split copies the whole amount to each part.
    ``conserve=True`` divides an old area's amount equally among the
    distinct new codes it links to and counts merges once, so totals are
    conserved.  New codes map to middle areas by the modal hierarchy; only
    English middle areas within ``years`` are kept.
    """
    cols = list(amounts)
    m = _to_msoa(amounts_on_new_codes(lsoa_amounts, code_changes, conserve, cols), hierarchy)
    out = (
        m.where(contains_english("msoa_code") & F.col("year").between(*years))
        .groupBy("msoa_code", "year")
        .agg(*[strict_sum(c).alias(f"msoa_{c}") for c in cols])
    )
    return out.select("msoa_code", "year", *[f"msoa_{c}" for c in cols])


def rollup_rate(
    lsoa_rates: DataFrame,
    code_changes: DataFrame,
    hierarchy: DataFrame,
    conserve: bool = False,
) -> DataFrame:
    """Patient-weighted rollup of a small-area rate to 2021 middle areas.

    Per (new_code, year): rate = sum(smok_rate x patients) / sum(patients)
    and weight = mean of patients (the study's choice: a merged area carries
    the mean count, each part of a split the full count).  ``conserve=True``
    uses the summed count for merges and divides splits equally.  Per
    (msoa, year): smokprev = sum(rate x weight) / sum(weight).  Any NULL term
    gives NULL and a zero divisor gives NULL.
    """
    links = level_links(code_changes, "LSOA")
    if conserve:
        links = links.distinct()
        fan = links.groupBy("old_code").agg(F.count(F.lit(1)).alias("_fan"))
        links = links.join(fan, "old_code")
    j = lsoa_rates.join(links, lsoa_rates["lsoa_code"] == links["old_code"], "inner")
    if conserve:
        j = j.withColumn("patients", F.col("patients") / F.col("_fan"))
    prod = F.col("smok_rate") * F.col("patients")
    den = F.sum("patients")
    weight = strict_sum("patients") if conserve else strict_avg("patients")
    per_new = j.groupBy("new_code", "year").agg(
        F.when(all_present(prod) & (den != 0), F.sum(prod) / den).alias("_rate"),
        weight.alias("_weight"),
    )
    m = _to_msoa(per_new, hierarchy).where(contains_english("msoa_code"))
    prod2 = F.col("_rate") * F.col("_weight")
    den2 = F.sum("_weight")
    return m.groupBy("msoa_code", "year").agg(
        F.when(all_present(prod2) & (den2 != 0), F.sum(prod2) / den2).alias("smokprev")
    )
