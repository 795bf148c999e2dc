"""The study's tables as they are published: folders of CSV files.

    <folder>/<table>/<any folder naming the year>/*.csv    yearly measures
    <folder>/spend_lines/<one folder for each month>/*.csv spending extracts
    <folder>/<table>/*.csv                                 lookups, code changes, price index
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.sources.files import SPENDING_EXTRACT_TYPES, read_file_sets, spending_lines
from panelforge.sources.tables import ORDER_FILE, ORDER_ROW, SCHEMAS, Tables

YEARLY = ("energy_ratings", "housing_age", "population", "air_quality", "registrations", "smoking_register")
"""Tables with a set of files for each year; the year stands only in the folder's or file's name."""

POSITIONS = {"smoking_register": {"smokers": 3}}
"""Columns that publishers name anew each year but keep in their place."""


class PublishedTables(Tables):
    """The same tables as :class:`Tables`, read from published CSV files."""

    def get(self, name: str, with_order: bool = False) -> DataFrame:
        folder = f"{self.base.rstrip('/')}/{name}"
        if name == "spend_lines":
            return spending_lines(read_file_sets(self.spark, f"{folder}/*/*.csv", SPENDING_EXTRACT_TYPES))
        yearly = name in YEARLY
        types = {f.name: f.dataType.simpleString() for f in SCHEMAS[name].fields if not (yearly and f.name == "year")}
        rows = read_file_sets(self.spark, f"{folder}/*/*.csv" if yearly else f"{folder}/*.csv", types, POSITIONS.get(name), "year" if yearly else None)
        # Rows of a block are read in order by one task, so their running number orders them.
        order = {ORDER_FILE: F.concat("source_file", F.lit("#"), F.lpad(F.col("source_block").cast("string"), 20, "0")),
                 ORDER_ROW: F.monotonically_increasing_id()} if with_order else {}
        return rows.withColumns(order).select(*SCHEMAS[name].names, *order)
