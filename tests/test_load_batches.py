"""Load-batch merges on small hand-made spending lines (made up for the test)."""

from __future__ import annotations

import datetime as dt

from panelforge.session import scratch_path
from panelforge.sources.tables import SCHEMAS
from panelforge.streaming.merge import MONTH_KEYS, VersionedTotals, merge_in_load_batches, skip_null_view

M = dt.date(2022, 5, 1)


def _line(line_id, practice, cost, loaded, bnf="0301011R0AAAAAA", month=M):
    return (line_id, practice, "name", "00A", bnf, month, cost, 1.0, 2.0, 4, loaded)


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def _rows(spark, root):
    return sorted(
        (tuple(r) for r in skip_null_view(VersionedTotals(spark, root, MONTH_KEYS).totals(), MONTH_KEYS)
        .select("practice_code", "month", "bnf_code", "lines", "cost")
        .collect()),
        key=_key,
    )


def test_undated_and_redelivered_lines_count_once(spark):
    t1 = dt.datetime(2022, 6, 20)
    t2 = dt.datetime(2023, 7, 1)
    rows = [
        _line(1, "A1", 10.0, t1),
        _line(1, "A1", 10.0, t2),  # re-delivered a year later
        _line(2, "A1 ", None, t1),  # trailing space, no cost
        _line(3, "B2", 5.0, None),  # no load time
        _line(3, "B2", 5.0, None),  # no load time, repeated
        _line(4, None, 7.0, None, month=None),  # NULL practice and month stay as keys
        _line(5, "B2", 1.5, t2, bnf="0302000C0AAAAAA"),
    ]
    lines = spark.createDataFrame(rows, SCHEMAS["spend_lines"])
    root = scratch_path(spark, "test_upsert")
    merge_in_load_batches(spark, lines, root, MONTH_KEYS, period="year")
    first = _rows(spark, root)
    versions = spark.read.parquet(f"{root}/_log").count()
    merge_in_load_batches(spark, lines, root, MONTH_KEYS, period="year")
    assert _rows(spark, root) == first
    assert spark.read.parquet(f"{root}/_log").count() == versions == 3
    assert first == sorted(
        [
            ("A1", M, "0301011R0AAAAAA", 2, 10.0),
            ("B2", M, "0301011R0AAAAAA", 1, 5.0),
            ("B2", M, "0302000C0AAAAAA", 1, 1.5),
            (None, None, "0301011R0AAAAAA", 1, 7.0),
        ],
        key=_key,
    )


def test_late_undated_lines_get_a_new_version(spark):
    t1 = dt.datetime(2022, 6, 20)
    root = scratch_path(spark, "test_upsert_late")
    first = spark.createDataFrame([_line(1, "A1", 1.0, t1)], SCHEMAS["spend_lines"])
    merge_in_load_batches(spark, first, root, MONTH_KEYS, period="year")
    more = spark.createDataFrame([_line(1, "A1", 1.0, t1), _line(9, "A1", 2.0, None)], SCHEMAS["spend_lines"])
    merge_in_load_batches(spark, more, root, MONTH_KEYS, period="year")
    merge_in_load_batches(spark, more, root, MONTH_KEYS, period="year")
    assert _rows(spark, root) == [("A1", M, "0301011R0AAAAAA", 2, 3.0)]
    assert sorted(r[0] for r in spark.read.parquet(f"{root}/_log").select("version").collect()) == [1, 2]


def test_seen_ids_are_read_by_period(spark):
    t1 = dt.datetime(2022, 6, 20)
    june = dt.date(2022, 6, 1)
    rows = [_line(1, "A1", 1.0, t1), _line(2, "A1", 1.0, t1, month=june), _line(3, "A1", 1.0, t1, month=None)]
    root = scratch_path(spark, "test_seen_by_period")
    merge_in_load_batches(spark, spark.createDataFrame(rows, SCHEMAS["spend_lines"]), root, MONTH_KEYS, period="year")
    table = VersionedTotals(spark, root, MONTH_KEYS)
    later = 10**9

    def ids(periods):
        return sorted(r[0] for r in table.seen_ids(below=later, periods=periods).select("line_id").collect())

    assert ids([M]) == [1]
    assert ids([june, None]) == [2, 3]
    assert ids([]) == []
    assert ids(None) == [1, 2, 3]


def test_later_deliveries_lose_nothing(spark):
    old, early, late = dt.datetime(2021, 3, 1), dt.datetime(2022, 6, 20), dt.datetime(2022, 11, 2)
    root = scratch_path(spark, "test_later_deliveries")

    def deliver(*rows):
        merge_in_load_batches(spark, spark.createDataFrame(list(rows), SCHEMAS["spend_lines"]), root, MONTH_KEYS)
        return [r[3:] for r in _rows(spark, root)]

    assert deliver(_line(1, "A1", 10.0, early)) == [(1, 10.0)]
    assert deliver(_line(1, "A1", 10.0, early), _line(2, "A1", 5.0, late)) == [(2, 15.0)]  # the same load year
    assert deliver(_line(3, "A1", 1.0, old)) == [(3, 16.0)]  # an earlier load year
    assert deliver(_line(4, "A1", 2.0, early), _line(4, "A1", 2.0, late)) == [(4, 18.0)]  # copies with two load times
    versions = spark.read.parquet(f"{root}/_log").count()
    assert deliver(_line(4, "A1", 2.0, late), _line(2, "A1", 5.0, late)) == [(4, 18.0)]
    assert spark.read.parquet(f"{root}/_log").count() == versions
