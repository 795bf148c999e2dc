"""Each job with reference SQL returns what the SQL returns, on the tables and on odd rows."""

from __future__ import annotations

import pytest

from panelforge.plans import jobs, money
from panelforge.plans.reference import reference_sql

from .compare import assert_same, duckdb_result

SQL = reference_sql()
JOBS = {n: getattr(m, n) for m in (money, jobs) for n in SQL if hasattr(m, n)}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    expected = duckdb_result(base, SQL[name])
    got = JOBS[name](spark, base)
    assert_same(got, expected)
