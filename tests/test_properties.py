"""Properties that hold on any input: shares, neighbours, partition-count
invariance, and plans that keep the work on the JVM and spread over tasks."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from panelforge.operators import spending
from panelforge.plans import jobs
from panelforge.sources.tables import Tables

# Physical operators that evaluate Python code on the executors.
PYTHON_NODES = (
    "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
    "MapInPandas", "PythonMapInArrow", "MapInArrow", "AggregateInPandas", "WindowInPandas",
)

# Jobs whose input is every spending line or registration, the data that grows.
DATA_SIZED = {
    "practice_totals": lambda s, b: spending.practice_year_totals(Tables(s, b).spend_lines),
    "bnf_chapter_fiscal_spend": jobs.bnf_chapter_fiscal_spend,
    "ccg_fiscal_spend": jobs.ccg_fiscal_spend,
    "top_practices_by_cost": jobs.top_practices_by_cost,
    "late_line_profile": jobs.late_line_profile,
    "approx_distinct_practices_month": jobs.approx_distinct_practices_month,
    "approx_cost_quantiles_bnf": jobs.approx_cost_quantiles_bnf,
    "registration_shares": jobs.registration_shares,
    "lsoa_spend_apportion": jobs.lsoa_spend_apportion,
    "msoa_spend_rollup": jobs.msoa_spend_rollup,
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(DATA_SIZED))
def test_data_sized_plans_stay_on_the_jvm_and_partitioned(spark, sf001, name):
    plan = _plan(DATA_SIZED[name](spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert "SinglePartition" not in plan


def test_shares_sum_to_one_per_practice_year(spark, sf001):
    shares = jobs.registration_shares(spark, sf001)
    sums = (
        shares.groupBy("practice_code", "year")
        .agg(F.sum("share").alias("s"), F.count("share").alias("n"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("n") == F.col("rows"))
    )
    got = [r["s"] for r in sums.collect()]
    assert got and all(abs(s - 1.0) < 1e-9 for s in got)


def test_neighbours_are_symmetric_and_weights_sum_to_one(spark, sf001):
    pairs = {tuple(r) for r in jobs.queen_neighbours(spark, sf001).select("src", "dst").collect()}
    assert pairs and pairs == {(b, a) for a, b in pairs}
    assert all(a != b for a, b in pairs)
    sums = jobs.spatial_weights(spark, sf001).groupBy("src").agg(F.sum("w").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-12 for r in sums)


def _sorted_rows(df):
    def key(r):
        return tuple((v is None, "" if v is None else str(v)) for v in r)

    return sorted((tuple(r) for r in df.collect()), key=key)


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


@pytest.mark.parametrize("name", ["practice_totals", "top_practices_by_cost", "msoa_spend_rollup"])
def test_results_do_not_depend_on_the_partition_count(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        runs = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            runs.append(_sorted_rows(DATA_SIZED[name](spark, sf001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0]
    _same(runs[0], runs[1])


def test_apportioned_spending_conserves_registered_practice_totals(spark, sf001):
    """Each registered practice's spending is spread over its areas in full
    (its shares sum to 1); a missing total counts as 0."""
    from panelforge.functions.columns import trim_code

    shares = jobs.registration_shares(spark, sf001)
    assert shares.where(F.col("share").isNull()).count() == 0
    registered = shares.select(trim_code("practice_code").alias("practice_code"), "year").distinct()
    totals = spending.practice_year_totals(Tables(spark, sf001).spend_lines)
    want = {
        r["year"]: r["c"]
        for r in totals.join(registered, ["practice_code", "year"])
        .groupBy("year")
        .agg(F.sum(F.coalesce("cost", F.lit(0.0))).alias("c"))
        .collect()
    }
    got = {
        r["year"]: r["c"]
        for r in jobs.lsoa_spend_apportion(spark, sf001).groupBy("year").agg(F.sum("cost").alias("c")).collect()
    }
    assert want
    for year, cost in want.items():
        assert got[year] == pytest.approx(cost, rel=1e-9)
    assert all(abs(c or 0.0) < 1e-9 for y, c in got.items() if y not in want)


def test_practice_year_totals_match_brute_force_on_random_lines(spark):
    """Random lines (made up for the test): re-deliveries repeat exactly, codes
    may be padded or NULL, costs may be NULL or negative, months fall on both
    sides of every fiscal-year edge."""
    import datetime as dt

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from panelforge.sources.tables import SCHEMAS

    months = [None] + [dt.date(y, m, 1) for y in (2021, 2022, 2024, 2025) for m in (1, 3, 4, 6)]
    line = st.tuples(
        st.sampled_from(["A1", "A1 ", " B2", None]),
        st.sampled_from(months),
        st.one_of(st.none(), st.floats(-50, 500, allow_nan=False).map(lambda v: round(v, 2))),
    )

    def fiscal(m):
        if m is None:
            return None
        y = m.year + (1 if m.month >= 4 else 0)
        return y if 2022 <= y <= 2025 else None

    @settings(max_examples=12, deadline=None)
    @given(st.lists(line, min_size=1, max_size=12), st.lists(st.integers(0, 11), max_size=8))
    def check(lines, repeats):
        rows = [(i, p, "n", "00A", "0301011R0AAAAAA", m, c, 1.0, 2.0, 4, None) for i, (p, m, c) in enumerate(lines)]
        rows += [rows[j] for j in repeats if j < len(rows)]
        df = spark.createDataFrame(rows, SCHEMAS["spend_lines"])
        got = {(r["practice_code"], r["year"]): r["cost"] for r in spending.practice_year_totals(df).collect()}
        want: dict = {}
        for i, (p, m, c) in enumerate(lines):
            key = (None if p is None else p.strip(), fiscal(m))
            want.setdefault(key, []).append(c)
        want = {k: (None if any(v is None for v in vs) else sum(vs)) for k, vs in want.items()}
        assert set(got) == set(want)
        for k, v in want.items():
            assert (got[k] is None) == (v is None)
            if v is not None:
                assert got[k] == pytest.approx(v, abs=1e-9)

    check()
