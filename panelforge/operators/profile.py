"""Profiling of a panel: balance, missing values, spread, summaries, bins.

Each profile is one or two aggregations.  Where a statistic needs a
global scalar (a minimum, a bin width) it is computed by an aggregate that
returns one row, read on the driver as a handful of numbers, and fed back as
literals; no data rows are collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.columns import ratio


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("msoa_code", "year")) -> DataFrame:
    """Key values (NULLs equal) that occur on more than one row, with their row count."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    )


def panel_balance(df: DataFrame, unit: str = "msoa_code", time: str = "year") -> DataFrame:
    """Count units by the number of distinct periods they appear in (NULL is a period)."""
    per_unit = df.groupBy(unit).agg(F.count_distinct(F.struct(time)).alias("years_present"))
    return per_unit.groupBy("years_present").agg(F.count(F.lit(1)).alias("units"))


def null_profile(df: DataFrame) -> DataFrame:
    """Rows where each column is NULL (or NaN for floating columns), one row per column."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', `{f.name}`" for f in df.schema.fields)
    return wide.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, nulls)")


def within_variation(df: DataFrame, value: str, unit: str = "msoa_code") -> DataFrame:
    """Per unit: count, mean, sample SD and range of the non-NULL values."""
    v = F.col(value)
    return df.groupBy(unit).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        (F.max(v) - F.min(v)).alias("range"),
    )


def within_variation_summary(
    df: DataFrame, value: str, excluded: Sequence[str] = (), threshold: float = 0.01, unit: str = "msoa_code"
) -> DataFrame:
    """How the spread of ``value`` within units is distributed over the units.

    One row for the units' standard deviations (``sd``) and one for their
    ranges, without the ``excluded`` units.  ``share_below`` is the share of
    standard deviations below ``threshold``.
    """
    kept = df.where(F.coalesce(~F.col(unit).isin(*excluded), F.lit(True))) if excluded else df
    spread = within_variation(kept, value, unit)

    def summary(measure: str):
        v = F.col(measure)
        quartile = lambda p: F.percentile(v, F.lit(p))
        below = F.avg(F.when(v.isNotNull(), (v < threshold).cast("double"))) if measure == "sd" else F.lit(None).cast("double")
        return F.struct(
            F.lit(measure).alias("measure"), F.count(v).alias("areas"), F.count_if(v.isNull()).alias("nulls"),
            F.min(v).alias("min"), quartile(0.25).alias("q1"), quartile(0.5).alias("median"), F.avg(v).alias("mean"),
            quartile(0.75).alias("q3"), F.max(v).alias("max"), below.alias("share_below"))

    return spread.agg(F.array(summary("sd"), summary("range")).alias("rows")).select(F.inline("rows"))


def dispersion_ratio(df: DataFrame, value: str) -> DataFrame:
    """Mean, sample variance and their ratios; all NULL if any value is NULL."""
    v = F.col(value)
    ok = F.count(v) == F.count(F.lit(1))
    stats = df.agg(F.when(ok, F.avg(v)).alias("mean"), F.when(ok, F.var_samp(v)).alias("variance"))
    return stats.select(
        "mean",
        "variance",
        ratio(F.col("variance"), F.col("mean")).alias("var_to_mean"),
        ratio(F.col("mean"), F.col("variance")).alias("mean_to_var"),
    )


def numeric_summary(df: DataFrame, value: str) -> DataFrame:
    """Min, quartiles (linear interpolation), mean, max and NULL count.

    ``percentile`` is Spark's exact percentile with linear interpolation at
    position 1 + p(n - 1); it suits a panel, whose size is bounded by the
    number of areas and years.
    """
    v = F.col(value)
    return df.agg(
        F.min(v).alias("min"),
        F.percentile(v, F.lit(0.25)).alias("q1"),
        F.percentile(v, F.lit(0.5)).alias("median"),
        F.avg(v).alias("mean"),
        F.percentile(v, F.lit(0.75)).alias("q3"),
        F.max(v).alias("max"),
        F.count_if(v.isNull()).alias("nulls"),
    )


def share_below(df: DataFrame, value: str, threshold: float = 0.01) -> DataFrame:
    """Share of non-NULL values strictly below ``threshold``."""
    v = F.col(value)
    return df.where(v.isNotNull()).agg(
        F.lit(float(threshold)).alias("threshold"),
        F.count(F.lit(1)).alias("n"),
        F.avg((v < threshold).cast("double")).alias("share"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str], places: int = 3) -> DataFrame:
    """Pearson correlations of every ordered pair on rows complete in all ``cols``.

    One aggregate computes every covariance and standard deviation; the
    result is unpivoted to (var_a, var_b, value), rounded half to even.
    NULL when a variable is constant or fewer than two rows remain.
    """
    cols = list(cols)
    complete = df.dropna(subset=cols)
    aggs = [F.stddev_samp(c).alias(f"sd_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j >= i:
                aggs.append(F.covar_samp(a, b).alias(f"cv_{i}_{j}"))
    stats = complete.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            den = F.col(f"sd_{i}") * F.col(f"sd_{j}")
            val = F.bround(F.when(den > 0, F.col(f"cv_{lo}_{hi}") / den), places)
            entries.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), val.alias("value")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _nice_width(raw: float) -> float:
    """Smallest number of the form 1, 2 or 5 times a power of ten that is >= raw."""
    k = math.floor(math.log10(raw))
    for kk in (k - 1, k, k + 1):
        for m in (1, 2, 5):
            w = m * 10.0**kk if kk >= 0 else m / 10.0 ** (-kk)
            if w >= raw * (1 - 1e-12):
                return w
    return 10.0 ** (k + 1)


def histogram_auto(df: DataFrame, value: str) -> DataFrame:
    """Histogram with about log2(n) + 1 right-closed bins on round edges (Sturges)."""
    spark = df.sparkSession
    v = F.col(value)
    vals = df.where(v.isNotNull()).select(v.alias("v"))
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "bin_lo double, bin_hi double, count bigint"
    if st is None or not st["n"]:
        return spark.createDataFrame([], schema)
    n, lo, hi = st["n"], st["lo"], st["hi"]
    if hi == lo:
        return vals.agg(F.lit(lo).alias("bin_lo"), F.lit(hi).alias("bin_hi"), F.count(F.lit(1)).alias("count"))
    classes = math.ceil(math.log2(n) + 1)
    width = _nice_width((hi - lo) / classes)
    start = math.floor(lo / width)
    stop = math.ceil(hi / width)
    nbins = max(stop - start, 1)

    def edge(k):
        return (F.lit(start) + k) * F.lit(width)

    guess = F.ceil(F.col("v") / width) - start - 1
    idx = (
        F.when(F.col("v") <= edge(guess), guess - 1)
        .when(F.col("v") > edge(guess + 1), guess + 1)
        .otherwise(guess)
    )
    idx = F.least(F.greatest(idx, F.lit(0)), F.lit(nbins - 1)).cast("long")
    counts = vals.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    bins = spark.range(nbins).withColumnRenamed("id", "bin")
    return (
        bins.join(counts, "bin", "left")
        .select(
            ((F.lit(start) + F.col("bin")) * F.lit(width)).alias("bin_lo"),
            ((F.lit(start) + F.col("bin") + 1) * F.lit(width)).alias("bin_hi"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        )
    )


def histogram_faceted(df: DataFrame, value: str, by: str = "year", bins: int = 60) -> DataFrame:
    """Per-group counts on shared bins, for the raw values and their natural log.

    Bin b has centre min + b * width (width = range / (bins - 1)) and covers
    (centre - width/2, centre + width/2].  Bins are shared by all groups of
    a transform; empty bins are omitted.
    """
    v = F.col(value)
    raw = df.where(v.isNotNull()).select(F.lit("raw").alias("transform"), F.col(by).alias("_g"), v.alias("v"))
    logged = df.where(v > 0).select(F.lit("log").alias("transform"), F.col(by).alias("_g"), F.log(v).alias("v"))
    vals = raw.unionByName(logged)
    stats = vals.groupBy("transform").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    j = vals.join(F.broadcast(stats), "transform")
    width = (F.col("_hi") - F.col("_lo")) / (bins - 1)
    b = F.when(width > 0, F.ceil((F.col("v") - F.col("_lo")) / width - 0.5)).otherwise(F.lit(0))
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).cast("int")
    binned = j.select("transform", "_g", b.alias("bin"), "_lo", width.alias("_w"))
    return binned.groupBy("transform", "_g", "bin", "_lo", "_w").agg(F.count(F.lit(1)).alias("count")).select(
        "transform",
        F.col("_g").alias(by),
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_centre"),
        "count",
    )


def scatter_bins(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Two-way count grid standing in for a scatter plot; equal-width bins per axis."""
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(x).alias("x"), F.col(y).alias("y"))
    st = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if st is None or st[0] is None:
        return df.sparkSession.createDataFrame([], "x_bin int, y_bin int, count bigint")

    def idx(col, lo, hi):
        w = (hi - lo) / bins
        if w == 0:
            return F.lit(0)
        return F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")

    return (
        pts.select(idx("x", st[0], st[1]).alias("x_bin"), idx("y", st[2], st[3]).alias("y_bin"))
        .groupBy("x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
