"""Extracts fetched per drug code and month, from small files that the test writes."""

from __future__ import annotations

import pytest

from panelforge.plans import jobs

HEADER = "line_id,practice_code,practice_name,actual_cost,items,quantity\n"


def test_totals_count_a_line_once_and_a_missing_extract_fails(spark, tmp_path):
    extracts = {  # made up for the test
        "0301-2021-04-01": HEADER + '1, A1 ,"North, ""Old"" Surgery",2.5,1,1\n1, A1 ,"North, ""Old"" Surgery",2.5,1,1\n',
        "0301-2021-05-01": HEADER + '2,A1,"North, ""Old"" Surgery",NA,1,1\n,B2,South,1,1,1\n,B2,South,1,1,1\n',
        "0302-2021-04-01": HEADER,
    }
    for name, text in extracts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    (tmp_path / "0302-2021-05-01.csv").mkdir()
    template = f"file://{tmp_path}/{{code}}-{{month}}.csv"
    months = ["2021-04-01", "2021-05-01"]
    rows = {tuple(r) for r in jobs.fetched_practice_totals(spark, template, ["0301", "0302"], months).collect()}
    assert rows == {("0301", "A1", 'North, "Old" Surgery', 2, None, 2.0, 2.0, 2.5), ("0301", "B2", "South", 2, 2.0, 2.0, 2.0, 2.0)}
    with pytest.raises(Exception, match="0303-2021-04-01"):
        jobs.fetched_practice_totals(spark, template, ["0303"], months).collect()
