"""Refreshed area spending equals spending computed anew, and a refresh touches only what it must."""

from __future__ import annotations

import datetime as dt

import pytest

from panelforge.plans import jobs, money
from panelforge.plans.panel import Study
from panelforge.plans.reference import reference_sql
from panelforge.session import scratch_path
from panelforge.sources.tables import SCHEMAS, Tables
from panelforge.streaming.area_spending import AreaSpending

from .compare import assert_same, duckdb_result

AMOUNTS = ("items", "quantity", "cost")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("cutoff", [money.DELIVERY, dt.datetime(2023, 1, 1), dt.datetime(1999, 1, 1)])
def test_both_states_equal_a_full_build(spark, request, folder, cutoff):
    base = request.getfixturevalue(folder)
    found = money.area_spend_refresh(spark, base, cutoff)
    after = duckdb_result(base, reference_sql()["msoa_spend_rollup"])
    early = f"WITH spend_lines AS (SELECT * FROM memory.main.spend_lines WHERE loaded_at < TIMESTAMP '{cutoff}'), "
    before = duckdb_result(base, early + reference_sql()["msoa_spend_rollup"].lstrip().removeprefix("WITH "))
    for state, wanted in (("after", after), ("before", before)):
        assert_same(found.select("msoa_code", "year", *[found[f"{c}_{state}"].alias(f"msoa_{c}") for c in AMOUNTS]), wanted)


def _lines(spark, *rows):
    """Invented lines: id, practice, cost."""
    full = [(i, p, "name", "00A", "0301011R0AAAAAA", dt.date(2022, 5, 1), cost, 1.0, 2.0, 4, dt.datetime(2022, 6, i)) for i, p, cost in rows]
    return spark.createDataFrame(full, SCHEMAS["spend_lines"])


def test_deliveries(spark):
    regs = spark.createDataFrame([(2023, p, a, "ALL", 10.0) for p, a in (("p1", "a"), ("p1", "b"), ("p2", "b"), ("p3", "c"))], SCHEMAS["registrations"])
    links = spark.createDataFrame([("LSOA", x, x.upper()) for x in "abc"], "geo_level string, old_code string, new_code string")
    hierarchy = spark.createDataFrame([("A", "E1", "L"), ("B", "E2", "L"), ("C", "E3", "L")], "lsoa21cd string, msoa21cd string, ladcd string")
    stored = AreaSpending(spark, scratch_path(spark, "areas"))
    costs = lambda: {r["msoa_code"]: r["msoa_cost"] for r in stored.amounts().collect()}
    first = _lines(spark, (1, "p1", 100.0), (2, "p2", 10.0), (3, "p3", 7.0))
    assert stored.refresh(first, regs, links, hierarchy) == 3 and costs() == {"E1": 50.0, "E2": 60.0, "E3": 7.0}
    assert stored.refresh(first, regs, links, hierarchy) == 0 and stored.practices.latest() == 1
    # A delivery of new lines alone: p2 lives in E2 only.
    assert stored.refresh(_lines(spark, (4, "p2 ", 5.0)), regs, links, hierarchy) == 1 and costs() == {"E1": 50.0, "E2": 65.0, "E3": 7.0}
    # A late line without a cost makes the practice's cost unknown, which counts as 0.
    assert stored.refresh(_lines(spark, (1, "p1", 100.0), (5, "p1", None)), regs, links, hierarchy) == 2 and costs() == {"E1": 0.0, "E2": 15.0, "E3": 7.0}


def test_first_refresh_without_lines(spark, sf001):
    study, stored = Study(spark, sf001), AreaSpending(spark, scratch_path(spark, "areas"))
    stored.refresh(Tables(spark, sf001).spend_lines.limit(0), study.registrations, study.code_changes, study.hierarchy)
    assert stored.amounts().where("msoa_cost <> 0").count() == 0
    assert stored.amounts().count() == jobs.msoa_spend_rollup(spark, sf001).count()
