"""Area hierarchies, code changes and area-level measures on 2021 boundaries.

Small areas (LSOAs) nest in middle areas (MSOAs) and authorities (LADs).
Boundaries were redrawn in 2021, so measures published on 2011 codes are
moved onto 2021 codes through the many-to-many ``code_changes`` table.  All
tables here are keyed by area and year; they grow with the number of areas,
not with the spending data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.aggregates import modal_value, strict_avg, strict_max
from panelforge.functions.columns import contains_english, ratio, sentinel_to_zero, to_number
from panelforge.session import materialize
from panelforge.sources.tables import stored_order


def lsoa_modal_hierarchy(area_lookup_ordered: DataFrame) -> DataFrame:
    """Each 2021 small area's most frequent middle area and authority.

    ``area_lookup_ordered`` must carry the stored row order (read it with
    ``with_order=True``): a tie goes to the value whose first row comes
    earliest in the table.
    """
    order = stored_order()
    msoa = modal_value(area_lookup_ordered, ["lsoa21cd"], "msoa21cd", order)
    lad = modal_value(area_lookup_ordered, ["lsoa21cd"], "ladcd", order)
    return msoa.join(lad, "lsoa21cd").select("lsoa21cd", "msoa21cd", "ladcd")


def msoa_modal_authority(hierarchy: DataFrame, english_only: bool = True) -> DataFrame:
    """Each middle area's authority by one vote per small area.

    A tie goes to the authority held by the smallest small-area code.
    """
    out = modal_value(hierarchy, ["msoa21cd"], "ladcd", F.col("lsoa21cd"))
    if english_only:
        out = out.where(contains_english("msoa21cd"))
    return out.select("msoa21cd", "ladcd")


def lookup_disagreements(area_lookup: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Output areas whose middle area or authority differs from their small area's modal one."""
    h = hierarchy.select(
        F.col("lsoa21cd").alias("_l"),
        F.col("msoa21cd").alias("modal_msoa21cd"),
        F.col("ladcd").alias("modal_ladcd"),
    )
    j = area_lookup.join(h, area_lookup["lsoa21cd"].eqNullSafe(h["_l"]), "left")
    differs = ~F.col("msoa21cd").eqNullSafe(F.col("modal_msoa21cd")) | ~F.col("ladcd").eqNullSafe(
        F.col("modal_ladcd")
    )
    return j.where(differs).select(
        "oa21cd", "lsoa21cd", "msoa21cd", "modal_msoa21cd", "ladcd", "modal_ladcd"
    )


def code_succession_closure(code_changes: DataFrame) -> DataFrame:
    """Resolve chains of code changes to the codes finally in force.

    Breadth-first search over (geo_level, origin, current) paths, one
    join per link followed.  A code is final when it has no link to another
    code; each origin yields every final code it reaches (itself if it has
    no real link).  Visited pairs are remembered so cycles end; a cycle with
    no exit yields nothing.  Each round's frontier is checkpointed, so the
    lineage stays one round long.  Rounds equal the longest chain.
    """
    links = (
        code_changes.where(F.col("old_code") != F.col("new_code"))
        .select("geo_level", F.col("old_code").alias("cur"), F.col("new_code").alias("nxt"))
        .distinct()
    )
    has_out = links.select("geo_level", "cur").distinct()
    frontier = (
        code_changes.select("geo_level", F.col("old_code").alias("origin"))
        .distinct()
        .withColumn("cur", F.col("origin"))
    )
    frontier = materialize(frontier)
    visited = frontier
    results = []
    while True:
        finals = frontier.join(has_out, ["geo_level", "cur"], "left_anti").select(
            "geo_level", F.col("origin").alias("old_code"), F.col("cur").alias("final_code")
        )
        results.append(materialize(finals))
        moving = frontier.join(links, ["geo_level", "cur"], "inner").select(
            "geo_level", "origin", F.col("nxt").alias("cur")
        ).distinct()
        nxt = materialize(moving.join(visited, ["geo_level", "origin", "cur"], "left_anti"))
        if nxt.isEmpty():
            break
        visited = materialize(visited.unionByName(nxt))
        frontier = nxt
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.distinct()


def epc_rebase(energy: DataFrame, code_changes: DataFrame, rebase_years=(2022, 2023)) -> DataFrame:
    """Energy-rating share per 2021 middle area and year.

    Years in ``rebase_years`` carry 2011 codes: they are joined to the MSOA
    code changes on the old code (unmatched rows dropped) and averaged per
    new code and year, unweighted and strict; a split copies the old value.
    Other years pass through with their own codes.
    """
    links = code_changes.where(F.col("geo_level") == "MSOA").select("old_code", "new_code")
    old = energy.where(F.col("year").isin(list(rebase_years)))
    moved = (
        old.join(links, old["msoa_code"] == links["old_code"], "inner")
        .groupBy(F.col("new_code").alias("msoa_code"), "year")
        .agg(strict_avg("all_dwellings").alias("epc_prop_c"))
    )
    kept = energy.where(~F.col("year").isin(list(rebase_years)) | F.col("year").isNull()).select(
        "msoa_code", "year", F.col("all_dwellings").alias("epc_prop_c")
    )
    return moved.select("msoa_code", "year", "epc_prop_c").unionByName(kept)


def pre1919_share(housing: DataFrame, code_changes: DataFrame, restrict_years=(2022, 2023)) -> DataFrame:
    """Share of dwellings built before 1919 per middle area and year.

    MSOA rows for all bands; '-' counts as 0 in the two age bands but makes
    the total missing.  In ``restrict_years`` only codes that are new codes
    of MSOA changes are kept.  Repeated (area, year) rows collapse to the
    strict maximum of each number.
    """
    rows = housing.where((F.col("geography") == "MSOA") & (F.col("band") == "All")).select(
        F.col("ecode").alias("msoa_code"),
        "year",
        sentinel_to_zero("bp_pre_1900").alias("pre_1900"),
        sentinel_to_zero("bp_1900_1918").alias("b_1900_1918"),
        F.when(F.trim("all_properties") == "-", F.lit(None).cast("double"))
        .otherwise(to_number("all_properties"))
        .alias("all_props"),
    )
    new_codes = (
        code_changes.where(F.col("geo_level") == "MSOA").select(F.col("new_code").alias("msoa_code")).distinct()
    )
    restricted = rows.where(F.col("year").isin(list(restrict_years))).join(new_codes, "msoa_code", "left_semi")
    rest = rows.where(~F.col("year").isin(list(restrict_years)) | F.col("year").isNull())
    both = restricted.unionByName(rest)
    collapsed = both.groupBy("msoa_code", "year").agg(
        strict_max("pre_1900").alias("pre_1900"),
        strict_max("b_1900_1918").alias("b_1900_1918"),
        strict_max("all_props").alias("all_props"),
    )
    share = ratio(F.col("pre_1900") + F.col("b_1900_1918"), F.col("all_props"))
    return collapsed.select("msoa_code", "year", share.alias("pre1919_share"))


def population_stack(population: DataFrame, code_changes: DataFrame | None = None, rebase_years=()) -> DataFrame:
    """Population and over-65 share per middle area and year.

    All years use 2021 codes, so nothing is moved by default; years listed
    in ``rebase_years`` are moved onto 2021 codes like :func:`epc_rebase`.
    """
    out = population.select(
        "msoa_code", "year", "msoa_name", F.col("total").alias("total_pop"), "perc_over_65"
    )
    if rebase_years and code_changes is not None:
        links = code_changes.where(F.col("geo_level") == "MSOA").select("old_code", "new_code")
        old = out.where(F.col("year").isin(list(rebase_years)))
        names = modal_value(old.join(links, old["msoa_code"] == links["old_code"]), ["new_code", "year"],
                            "msoa_name", F.col("msoa_code"))
        moved = (
            old.join(links, old["msoa_code"] == links["old_code"])
            .groupBy("new_code", "year")
            .agg(strict_avg("total_pop").alias("total_pop"), strict_avg("perc_over_65").alias("perc_over_65"))
            .join(names, ["new_code", "year"])
            .withColumnRenamed("new_code", "msoa_code")
        )
        rest = out.where(~F.col("year").isin(list(rebase_years)))
        out = rest.unionByName(moved.select(*rest.columns))
    return out


def authority_pm25_series(air: DataFrame, code_changes: DataFrame, average_years=(2022,)) -> DataFrame:
    """Pollution per English authority and year with abolished authorities recoded.

    Years in ``average_years`` are averaged per authority first (strict);
    other years pass as given.  Codes containing 'E' are kept, then an
    authority listed as an old LAD code becomes each of its successors.
    No averaging happens after recoding.
    """
    avg_part = (
        air.where(F.col("year").isin(list(average_years)))
        .groupBy("year", "la_code")
        .agg(strict_avg("pm25").alias("pm25"))
    )
    rest = air.where(~F.col("year").isin(list(average_years)) | F.col("year").isNull()).select(
        "year", "la_code", "pm25"
    )
    stacked = avg_part.unionByName(rest).where(contains_english("la_code"))
    succ = (
        code_changes.where(F.col("geo_level") == "LAD")
        .select(F.col("old_code").alias("_old"), F.col("new_code").alias("_new"))
        .distinct()
    )
    j = stacked.join(succ, stacked["la_code"] == succ["_old"], "left")
    return j.select("year", F.coalesce("_new", "la_code").alias("la_code"), "pm25")


def authority_pm25_collapsed(series: DataFrame) -> DataFrame:
    """One strict-mean pollution value per authority and year."""
    return series.groupBy("la_code", "year").agg(strict_avg("pm25").alias("pm25"))


def area_covariates(
    epc: DataFrame,
    population: DataFrame,
    pre1919: DataFrame,
    authority: DataFrame,
    pm25: DataFrame,
) -> DataFrame:
    """Join area measures onto the energy-rating rows.

    NULL keys match NULL keys; only English middle areas are kept; each area
    gets its modal authority and that authority's pollution, and repeated
    pollution rows repeat the area row.
    """
    p = population.select(
        F.col("msoa_code").alias("_pm"), F.col("year").alias("_py"), "msoa_name", "total_pop", "perc_over_65"
    )
    h = pre1919.select(F.col("msoa_code").alias("_hm"), F.col("year").alias("_hy"), "pre1919_share")
    j = epc.join(p, epc["msoa_code"].eqNullSafe(p["_pm"]) & epc["year"].eqNullSafe(p["_py"]), "left")
    j = j.join(h, j["msoa_code"].eqNullSafe(h["_hm"]) & j["year"].eqNullSafe(h["_hy"]), "left")
    j = j.where(contains_english("msoa_code"))
    a = authority.select(F.col("msoa21cd").alias("_am"), F.col("ladcd").alias("la_code"))
    j = j.join(a, j["msoa_code"].eqNullSafe(a["_am"]), "left")
    q = pm25.select(F.col("la_code").alias("_ql"), F.col("year").alias("_qy"), "pm25")
    j = j.join(q, j["la_code"].eqNullSafe(q["_ql"]) & j["year"].eqNullSafe(q["_qy"]), "left")
    return j.select(
        "msoa_code", "la_code", "year", "msoa_name", "epc_prop_c", "pre1919_share",
        "total_pop", "perc_over_65", "pm25",
    )


def price_index_years(price_index_ordered: DataFrame, first_year: int = 2020, base_year: int = 2025,
                      expected_rows: int = 6) -> DataFrame:
    """Label the price index by year in stored order and add the factor to base-year prices.

    The table must hold exactly ``expected_rows`` rows; the n-th stored row
    gets year ``first_year + n - 1``.  The row count is checked first, so
    the ordering window below runs over a table of proven, fixed size.
    """
    n = price_index_ordered.count()
    if n != expected_rows:
        raise ValueError(f"price index has {n} rows, expected {expected_rows}")
    w = Window.orderBy(stored_order())
    labelled = price_index_ordered.select(
        (F.row_number().over(w) + F.lit(first_year - 1)).cast("int").alias("year"), "period", "deflator"
    )
    base = F.max(F.when(F.col("year") == base_year, F.col("deflator"))).over(Window.partitionBy(F.lit(1)))
    return labelled.select("year", "period", "deflator", ratio(base, F.col("deflator")).alias("to_2025"))
