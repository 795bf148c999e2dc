"""Writing results: Parquet tables and CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, optionally partitioned by the given columns.

    By default the write fails if ``path`` exists: nothing already stored
    there is replaced.  Pass ``mode='append'`` to add files.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and return the written table; the lineage ends at the files."""
    write_table(df, path, partition_by)
    spark = df.sparkSession
    out = spark.read.parquet(path)
    return out.select(*df.columns)


def csv_sink(df: DataFrame, path: str, null_value: str = "NA", row_numbers: bool = False,
             order_by: Sequence[str] = ()) -> None:
    """Export CSV with a header, ``NA`` for missing values and doubled quotes.

    The export fails if ``path`` exists.

    ``order_by`` sorts the output (missing keys last) so files list groups
    in key order; ``row_numbers`` is not supported across partitions and is
    kept off.
    """
    if row_numbers:
        raise ValueError("row numbers are not written; sort by a key instead")
    if order_by:
        from pyspark.sql import functions as F

        df = df.orderBy(*[F.asc_nulls_last(c) for c in order_by])
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", null_value)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("quoteAll", False)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV written by :func:`csv_sink` back with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("enforceSchema", False)
        .csv(path)
    )
