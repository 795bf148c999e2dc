"""File scans: CSV layouts and GeoJSON boundaries.

The CSV files are made up for the test; the boundary round trip uses the
boundaries table of the test data.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from panelforge.sources import files
from panelforge.sources.tables import Tables

TYPES = {"BNF_CODE": "string", "ITEMS": "double", "ACTUAL_COST": "double", "YEAR_MONTH": "date"}


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_typed_scan_keeps_codes_and_reads_missing_values(spark, tmp_path):
    _write(
        tmp_path / "extract_1.csv",
        'BNF_CODE,PRACTICE_NAME,ITEMS,ACTUAL_COST,YEAR_MONTH\n'
        '0301011R0AAAAAA,"SMITH, JONES",3,"1,234.5",2021-04-01\n'
        '0302000C0AAAAAA,  PLAIN  ,NA,,2021-05-01\n'
        '0303000X0AAAAAA,"SAID ""HI""",n/a,7,not a date\n',
    )
    df = files.read_csv_typed(spark, str(tmp_path / "extract_1.csv"), TYPES)
    assert df.columns == ["bnf_code", "practice_name", "items", "actual_cost", "year_month"]
    rows = [tuple(r) for r in df.orderBy("bnf_code").collect()]
    assert rows == [
        ("0301011R0AAAAAA", "SMITH, JONES", 3.0, 1234.5, dt.date(2021, 4, 1)),
        ("0302000C0AAAAAA", "PLAIN", None, None, dt.date(2021, 5, 1)),
        ("0303000X0AAAAAA", 'SAID "HI"', None, 7.0, None),
    ]


def test_numbered_scan_refuses_reordered_columns(spark, tmp_path):
    _write(tmp_path / "extract_1.csv", "BNF_CODE,ITEMS\n0301,1\n")
    _write(tmp_path / "extract_2.csv", "BNF_CODE,ITEMS\n0302,2\n")
    df = files.read_numbered_extracts(spark, str(tmp_path), "extract_*.csv", {"ITEMS": "double"})
    got = sorted((r["bnf_code"], r["items"], r["source_file"]) for r in df.collect())
    assert got == [("0301", 1.0, "extract_1.csv"), ("0302", 2.0, "extract_2.csv")]
    _write(tmp_path / "extract_3.csv", "ITEMS,BNF_CODE\n3,0303\n")
    with pytest.raises(Exception):
        files.read_numbered_extracts(spark, str(tmp_path), "extract_*.csv", {"ITEMS": "double"}).collect()


def test_inferred_scan_keeps_named_codes_as_text(spark, tmp_path):
    _write(tmp_path / "a.csv", "code,value\n0301,1.5\n0302,2\n")
    df = files.read_csv_inferred(spark, str(tmp_path / "a.csv"), keep_as_text=["CODE"])
    assert dict(df.dtypes) == {"code": "string", "value": "double"}
    assert sorted(r["code"] for r in df.collect()) == ["0301", "0302"]


def test_by_year_scan_takes_the_year_from_the_file_name(spark, tmp_path):
    _write(tmp_path / "air quality 2022.csv", "la_code,pm25\nE06000001,7.5\n")
    _write(tmp_path / "air quality 2023.csv", "la_code,pm25\nE06000001,NA\n")
    df = files.read_by_year(spark, str(tmp_path), "air*.csv", {"pm25": "double"})
    assert sorted(tuple(r) for r in df.select("year", "la_code", "pm25").collect()) == [
        (2022, "E06000001", 7.5),
        (2023, "E06000001", None),
    ]


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert files.drop_column_range(df, "b", "c").columns == ["a", "d"]
    assert df.select(files.column_at(df, 3, "fourth")).first()["fourth"] == 4
    other = spark.createDataFrame([(5,)], "d int")
    stacked = files.union_by_name([df, other], fill_missing=True)
    assert sorted((tuple(r) for r in stacked.collect()), key=lambda r: r[3]) == [(1, 2, 3, 4), (None, None, None, 5)]


def test_geojson_round_trip_is_exact(spark, data_root, tmp_path):
    b = Tables(spark, os.path.join(data_root, "sf0.001")).boundaries.select("msoa21cd", "geometry")
    out = str(tmp_path / "boundaries.geojsonl")
    files.write_boundaries_geojson(b, out)
    back = files.read_boundaries_geojson(spark, out, "msoa21cd")
    assert back.exceptAll(b).isEmpty() and b.exceptAll(back).isEmpty()


def test_geojson_polygon_becomes_one_part(spark, tmp_path):
    _write(
        tmp_path / "one.geojsonl",
        '{"type":"Feature","properties":{"id":"A"},"geometry":{"type":"Polygon",'
        '"coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}}\n'
        '{"type":"Feature","properties":{"id":"B"},"geometry":null}\n',
    )
    rows = {r["id"]: r["geometry"] for r in files.read_boundaries_geojson(spark, str(tmp_path / "one.geojsonl"), "id").collect()}
    assert rows == {"A": [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]], "B": None}


def test_spending_extracts_total_like_the_lines(spark, tmp_path):
    """Made-up extracts: a line re-delivered in a later extract, a missing cost,
    grouping commas, a padded practice code and months on both sides of a
    fiscal-year boundary."""
    from panelforge.plans import jobs

    header = "line_id,date,row_id,row_name,ccg,bnf_code,actual_cost,items,quantity,setting\n"
    os.makedirs(tmp_path / "m1")
    os.makedirs(tmp_path / "m2")
    _write(
        tmp_path / "m1" / "part-0.csv",
        header
        + '1,2025-03-01,A81001,ONE,00K,0301011R0AAAAAA,"1,000.5",2,10,4\n'
        + "2,2025-03-01,A81001 ,ONE,00K,0302000C0AAAAAA,-0.5,1,5,4\n"
        + "3,2024-04-01,B82002,TWO,00L,0303000X0AAAAAA,NA,1,1,4\n",
    )
    _write(
        tmp_path / "m2" / "part-0.csv",
        header
        + '1,2025-03-01,A81001,ONE,00K,0301011R0AAAAAA,"1,000.5",2,10,4\n'
        + "4,2025-04-01,A81001,ONE,00K,0301011R0AAAAAA,3,1,1,4\n"
        + "5,NA,B82002,TWO,00L,0301011R0AAAAAA,2,1,1,4\n"
        + "6,2024-05-01,B82002,TWO,00L,0301011R0AAAAAA,4,1,1,4\n",
    )
    lines = files.read_spending_extracts(spark, str(tmp_path), "m*/*.csv")
    assert lines.where("bnf_code = '0301011R0AAAAAA'").count() == 5
    got = {
        (r["practice_code"], r["year"]): (r["cost"], r["items"], r["quantity"])
        for r in jobs.extract_practice_year_spend(spark, str(tmp_path), "m*/*.csv").collect()
    }
    assert got == {
        ("A81001", 2025): (1000.0, 3.0, 15.0),
        ("A81001", None): (3.0, 1.0, 1.0),
        ("B82002", 2025): (None, 2.0, 2.0),
        ("B82002", None): (2.0, 1.0, 1.0),
    }


def test_boundary_layer_neighbours_from_geojson(spark, tmp_path):
    """Made-up layer: two squares sharing an edge, one touching them at a
    corner only (queen contiguity), a detached square and a feature
    without geometry."""
    from panelforge.plans import jobs

    def square(x, y):
        return f"[[[{x},{y}],[{x + 1},{y}],[{x + 1},{y + 1}],[{x},{y + 1}],[{x},{y}]]]"

    _write(
        tmp_path / "layer.geojsonl",
        '{"type":"Feature","properties":{"id":"A"},"geometry":{"type":"Polygon","coordinates":' + square(0, 0) + "}}\n"
        '{"type":"Feature","properties":{"id":"B"},"geometry":{"type":"MultiPolygon","coordinates":['
        + square(1, 0) + "]}}\n"
        '{"type":"Feature","properties":{"id":"C"},"geometry":{"type":"Polygon","coordinates":' + square(2, 1) + "}}\n"
        '{"type":"Feature","properties":{"id":"D"},"geometry":{"type":"Polygon","coordinates":' + square(9, 9) + "}}\n"
        '{"type":"Feature","properties":{"id":"E"},"geometry":null}\n',
    )
    pairs = {tuple(r) for r in jobs.boundary_layer_neighbours(spark, str(tmp_path / "layer.geojsonl"), "id").collect()}
    assert pairs == {("A", "B"), ("B", "A"), ("B", "C"), ("C", "B")}
