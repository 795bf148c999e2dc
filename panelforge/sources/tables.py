"""Typed scans of the study's input tables.

Each table is read with a declared schema so that drug codes keep their
leading zeros and counts published as text stay text until they are parsed
on purpose.  ``with_order=True`` adds the table's stored row order (file path
and row position inside the file), which the modal-value rules need as a
tie-break; it is captured at the scan because Spark keeps no row order after
a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "spend_lines": _schema(
        ("line_id", L), ("practice_code", S), ("practice_name", S), ("ccg_code", S),
        ("bnf_code", S), ("month", T.DateType()), ("actual_cost", D), ("items", D),
        ("quantity", D), ("setting", I), ("loaded_at", T.TimestampNTZType()),
    ),
    "registrations": _schema(
        ("year", I), ("practice_code", S), ("lsoa_code", S), ("sex", S), ("patients", D),
    ),
    "smoking_register": _schema(
        ("practice_code", S), ("practice_name", S), ("list_size_15plus", S),
        ("smokers", D), ("year", I),
    ),
    "area_lookup": _schema(
        ("oa21cd", S), ("lsoa21cd", S), ("lsoa21nm", S), ("msoa21cd", S),
        ("msoa21nm", S), ("ladcd", S), ("ladnm", S),
    ),
    "code_changes": _schema(
        ("change_id", L), ("geo_level", S), ("old_code", S), ("new_code", S),
        ("change_type", S), ("effective_date", T.DateType()),
    ),
    "energy_ratings": _schema(
        ("year", I), ("msoa_code", S), ("msoa_name", S), ("all_dwellings", D),
    ),
    "housing_age": _schema(
        ("year", I), ("geography", S), ("ecode", S), ("area_name", S), ("band", S),
        ("bp_pre_1900", S), ("bp_1900_1918", S), ("all_properties", S),
    ),
    "population": _schema(
        ("year", I), ("msoa_code", S), ("msoa_name", S), ("total", D), ("perc_over_65", D),
    ),
    "air_quality": _schema(("year", I), ("la_code", S), ("pm25", D)),
    "price_index": _schema(("period", S), ("deflator", D)),
    "boundaries": _schema(
        ("msoa21cd", S),
        ("geometry", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(D))))),
    ),
}

ORDER_FILE = "_src_file"
ORDER_ROW = "_src_row"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *, with_order: bool = False) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema.

    Columns are projected by name, so files carrying extra or reordered
    columns still line up.  Filters and projections applied later are pushed
    into the Parquet scan by Catalyst.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base, name))
    cols: list[Column] = [F.col(f.name) for f in schema.fields]
    if with_order:
        cols += [
            F.col("_metadata.file_path").alias(ORDER_FILE),
            F.col("_metadata.row_index").alias(ORDER_ROW),
        ]
    return df.select(*cols)


def stored_order() -> Column:
    """A sortable struct giving a row's position in the stored table."""
    return F.struct(F.col(ORDER_FILE), F.col(ORDER_ROW))


class Tables:
    """Lazy accessor for the input tables of one data folder.

    ``Tables(spark, base).spend_lines`` is the typed DataFrame of
    ``base/spend_lines.parquet``.  Nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def get(self, name: str, with_order: bool = False) -> DataFrame:
        return read_table(self.spark, self.base, name, with_order=with_order)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)
