"""Spending lines: curation, fiscal-year totals and spending profiles.

A spending line is one (practice, month, drug presentation) row of the
monthly extracts.  Extracts are re-delivered now and then, so every total
counts a ``line_id`` once.  A re-delivered line repeats exactly, so
de-duplication is a hash ``distinct`` over the few projected columns: a
hash aggregate with fixed-width buffers whose shuffle is keyed on the whole
projected row (uniform, so the practice holding a tenth of all lines does
not skew it).  ``dropDuplicates(["line_id"])`` would instead keep the
string columns through ``first()``, a sort aggregate that is about 40%
slower.  Every total after it is a partial aggregate whose map-side combine
shrinks the data to one row per group and task before the second, small
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.aggregates import strict_sum
from panelforge.functions.columns import fiscal_year, trim_code

MEASURES = ("actual_cost", "items", "quantity")


def once_per_line(lines: DataFrame, *cols: str) -> DataFrame:
    """Keep one copy of each ``line_id`` (copies are identical re-deliveries).

    Only ``cols`` travel through the shuffle, so callers that need three
    columns do not move the other eight.  Because copies agree in every
    column, the distinct projected rows are exactly one row per ``line_id``.
    """
    keep = ["line_id", *[c for c in cols if c != "line_id"]]
    return lines.select(*keep).distinct()


def with_fiscal_year(lines: DataFrame, first: int = 2022, last: int = 2025) -> DataFrame:
    return lines.withColumn("year", fiscal_year("month", first, last))


def curate_lines(lines: DataFrame, first: int = 2022, last: int = 2025) -> DataFrame:
    """One row per line_id with trimmed practice code and name and a fiscal year."""
    cols = [
        "line_id", "practice_code", "practice_name", "ccg_code", "bnf_code", "month",
        "year", "actual_cost", "items", "quantity", "setting", "loaded_at",
    ]
    out = (
        lines.withColumn("practice_code", trim_code("practice_code"))
        .withColumn("practice_name", trim_code("practice_name"))
        .withColumn("year", fiscal_year("month", first, last))
        .select(*cols)
    )
    return out.distinct()


def practice_year_totals(
    lines: DataFrame, first: int = 2022, last: int = 2025, unique_lines: bool = False
) -> DataFrame:
    """Strict cost, items and quantity totals per trimmed practice and fiscal year.

    Months outside the span (and NULL months) form the NULL-year group; NULL
    practice codes form one group.  A total is NULL if any line of its group
    lacks that measure.  ``unique_lines=True`` skips de-duplication for input
    that already holds each line once (a curated table).
    """
    if unique_lines:
        once = lines.select("line_id", "practice_code", "month", *MEASURES)
    else:
        once = once_per_line(lines, "practice_code", "month", *MEASURES)
    return (
        once.select(
            trim_code("practice_code").alias("practice_code"),
            fiscal_year("month", first, last).alias("year"),
            *MEASURES,
        )
        .groupBy("practice_code", "year")
        .agg(
            strict_sum("actual_cost").alias("cost"),
            strict_sum("items").alias("items"),
            strict_sum("quantity").alias("quantity"),
        )
    )


def fetched_practice_totals(extracts: DataFrame) -> DataFrame:
    """Totals of fetched extracts per requested drug code and practice.

    A line counts once, however often it was delivered; lines without a
    ``line_id`` cannot be told apart and all count.  The totals are NULL if a
    line of the group lacks the value, ``known_cost`` adds up the costs present.
    """
    key = F.coalesce("line_id", -1 - F.monotonically_increasing_id())
    lines = extracts.select(
        key.alias("line"), F.col("code").alias("bnf_code"), trim_code("practice_code").alias("practice_code"),
        trim_code("practice_name").alias("practice_name"), "actual_cost", "items", "quantity",
    ).distinct()
    return lines.groupBy("bnf_code", "practice_code", "practice_name").agg(
        F.count(F.lit(1)).alias("lines"),
        strict_sum("actual_cost").alias("total_cost"),
        strict_sum("items").alias("total_items"),
        strict_sum("quantity").alias("total_quantity"),
        F.sum("actual_cost").alias("known_cost"),
    )


def section_year_spend(lines: DataFrame, width: int = 4) -> DataFrame:
    """Lines and spending per drug section (leading characters of the code) and fiscal year."""
    once = once_per_line(lines, "bnf_code", "month", *MEASURES)
    return (
        once.select(
            F.substring("bnf_code", 1, width).alias("section"),
            fiscal_year("month").alias("year"),
            "line_id",
            *MEASURES,
        )
        .groupBy("section", "year")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("actual_cost").alias("cost"),
            F.sum("items").alias("items"),
            F.sum("quantity").alias("quantity"),
        )
    )


def ccg_year_spend(lines: DataFrame) -> DataFrame:
    """Spending and number of distinct practices per commissioning group and fiscal year."""
    once = once_per_line(lines, "ccg_code", "practice_code", "month", *MEASURES)
    return (
        once.select(
            "ccg_code",
            fiscal_year("month").alias("year"),
            trim_code("practice_code").alias("practice_code"),
            *MEASURES,
        )
        .groupBy("ccg_code", "year")
        .agg(
            F.count_distinct("practice_code").alias("practices"),
            F.sum("actual_cost").alias("cost"),
            F.sum("items").alias("items"),
            F.sum("quantity").alias("quantity"),
        )
    )


def top_practices(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` practices with the largest spending in each fiscal year.

    Costs are first totalled per (year, practice) -- one row per practice --
    so the ranking window only sees practices, never lines.
    """
    once = once_per_line(lines, "practice_code", "month", "actual_cost")
    per_practice = (
        once.select(
            fiscal_year("month").alias("year"),
            trim_code("practice_code").alias("practice_code"),
            "actual_cost",
        )
        .where(F.col("year").isNotNull() & F.col("practice_code").isNotNull())
        .groupBy("year", "practice_code")
        .agg(F.sum("actual_cost").alias("cost"))
    )
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("cost"), F.asc("practice_code"))
    return (
        per_practice.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("year", F.col("rank").cast("int").alias("rank"), "practice_code", "cost")
    )


def late_line_profile(lines: DataFrame, late_after_days: int = 90) -> DataFrame:
    """Per month: lines, lines that arrived more than ``late_after_days`` late, worst lag."""
    once = once_per_line(lines, "month", "loaded_at").where(F.col("month").isNotNull())
    lag = F.datediff(F.to_date("loaded_at"), F.col("month"))
    return (
        once.select("month", lag.alias("lag_days"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("lag_days") > late_after_days).alias("late_lines"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def approx_distinct_practices_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct practices per month.

    Copies do not change a distinct count, so no de-duplication shuffle is
    needed: each task keeps one small sketch per month.
    """
    return (
        lines.select("month", trim_code("practice_code").alias("practice_code"))
        .where(F.col("month").isNotNull() & F.col("practice_code").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("practice_code", rsd).alias("practices"))
    )


def approx_cost_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line cost per drug presentation.

    ``percentile_approx`` merges mergeable quantile sketches, so a drug code
    holding most lines is summarised by every task in parallel rather than
    sorted in one.
    """
    once = once_per_line(lines, "bnf_code", "actual_cost").where(F.col("actual_cost").isNotNull())
    q = F.percentile_approx("actual_cost", [0.5, 0.9], accuracy)
    return (
        once.groupBy("bnf_code")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("bnf_code", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


QUARANTINE_RULES = ("no_practice", "no_month", "out_of_span", "missing_measure")


def quarantine_reason(span_start: str = "2021-04-01", span_end: str = "2025-03-01"):
    """The first rule a line fails, or NULL when it passes every rule."""
    pc = trim_code("practice_code")
    return (
        F.when(pc.isNull() | (F.length(pc) != 6), F.lit("no_practice"))
        .when(F.col("month").isNull(), F.lit("no_month"))
        .when(
            (F.col("month") < F.lit(span_start).cast("date"))
            | (F.col("month") > F.lit(span_end).cast("date")),
            F.lit("out_of_span"),
        )
        .when(F.col("actual_cost").isNull() | F.col("items").isNull(), F.lit("missing_measure"))
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line_id that fails validation, with the first failing rule."""
    once = once_per_line(lines, "practice_code", "month", "actual_cost", "items")
    return once.select("line_id", quarantine_reason().alias("reason")).where(F.col("reason").isNotNull())


def validated_lines(lines: DataFrame) -> DataFrame:
    """Curated lines with ``reason`` (NULL when valid) and ``status`` ('clean' or 'quarantine')."""
    tagged = curate_lines(lines).withColumn("reason", quarantine_reason())
    return tagged.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )


def drug_prices(lines: DataFrame, prices: DataFrame, years: tuple[int, int] = (2022, 2025)) -> DataFrame:
    """A chained price index of the drugs themselves, one row per year.

    Each year is compared with the one before over the drug codes bought in
    both, at the quantities of the earlier year (``laspeyres``) and of the later
    one (``paasche``); ``fisher`` is their geometric mean.  ``drug_level`` chains
    these back from 1 in the last year and is NULL before a broken link.
    ``general_level`` is the general index, also 1 in the last year.  Lines
    without a cost or month don't count.
    """
    bought = (
        once_per_line(lines, "bnf_code", "month", "actual_cost", "quantity")
        .where(F.col("actual_cost").isNotNull())
        .groupBy("bnf_code", fiscal_year("month", *years).alias("year"))
        .agg(F.sum("actual_cost").alias("c1"), F.sum("quantity").alias("q1"))
        .where((F.col("c1") > 0) & (F.col("q1") > 0) & F.col("year").isNotNull())
    )
    earlier = bought.select("bnf_code", (F.col("year") + 1).alias("year"), F.col("c1").alias("c0"), F.col("q1").alias("q0"))
    ratio = lambda a, b: F.sum(a) / F.sum(b)
    p1, p0 = F.col("c1") / F.col("q1"), F.col("c0") / F.col("q0")
    links = bought.join(earlier, ["bnf_code", "year"]).groupBy("year").agg(
        F.count(F.lit(1)).alias("codes"),
        ratio(p1 * F.col("q0"), "c0").alias("laspeyres"),
        ratio("c1", p0 * F.col("q1")).alias("paasche"),
    ).withColumn("fisher", F.sqrt(F.col("laspeyres") * F.col("paasche")))
    first, last = years
    span = lines.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    # The level of a year is the product of all later links, turned round.
    later = links.select(F.col("year").alias("_later"), "fisher")
    levels = span.join(later, F.col("_later") > F.col("year"), "left").groupBy("year").agg(
        F.when(F.count("fisher") == last - F.col("year"), F.coalesce(F.product(1 / F.col("fisher")), F.lit(1.0))).alias("drug_level"))
    base = prices.where(F.col("year") == last).select(F.col("deflator").alias("_base"))
    general = prices.crossJoin(F.broadcast(base)).select("year", (F.col("deflator") / F.col("_base")).alias("general_level"))  # one row of base prices
    codes = F.when(F.col("year") > first, F.coalesce("codes", F.lit(0))).alias("codes")
    return (span.join(links, "year", "left").join(levels, "year", "left").join(general, "year", "left")
            .select("year", codes, "laspeyres", "paasche", "fisher", "drug_level", "general_level"))
