"""Reading published extract files: CSV layouts and GeoJSON boundaries.

Published inputs arrive as CSV files (one per month or per year) and
boundary layers as GeoJSON.  Every reader here is a single Spark scan over
all of its files, so the files are read in parallel and the result is one
DataFrame whatever the number of files.

CSV conventions (matching the published files):

* the first line is a header; columns are matched to declared types **by
  name**, and a file whose header differs from the declared names fails
  instead of silently shifting columns;
* ``NA`` and the empty field are both missing; quotes inside a field are
  doubled; whitespace around fields is trimmed;
* numbers are parsed leniently: grouping commas are removed and text that
  still is not a number becomes NULL rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = ("double", "float", "int", "integer", "bigint", "long", "smallint", "tinyint")


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", None)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("mode", "PERMISSIVE")
    )


def _typed(c: str, kind: str) -> Column:
    col = F.col(f"`{c}`")
    k = kind.lower()
    if k in _NUMERIC or k.startswith("decimal"):
        return F.regexp_replace(col, ",", "").try_cast(kind).alias(c)
    if k == "date":
        return F.try_to_date(col).alias(c) if hasattr(F, "try_to_date") else F.to_date(col).alias(c)
    if k == "string":
        return col.alias(c)
    return col.try_cast(kind).alias(c)


def header_columns(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """Column names from the header line (the scan reads only the first rows)."""
    return _csv_reader(spark).option("inferSchema", False).csv(paths).columns


def read_csv_typed(
    spark: SparkSession,
    paths: str | Sequence[str],
    types: Mapping[str, str],
    lower_case: bool = True,
) -> DataFrame:
    """Read CSV files with types declared by column name.

    Every column is read as text, checked against the header by name, then
    converted with ``try_cast`` (NULL for unparseable values).  Columns not
    named in ``types`` stay strings.  ``lower_case`` renames columns to lower
    case after typing.
    """
    names = header_columns(spark, paths)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = _csv_reader(spark).schema(schema).option("enforceSchema", False).csv(paths)
    out = raw.select(*[_typed(n, types.get(n, "string")) for n in names])
    if lower_case:
        out = out.toDF(*[n.lower() for n in names])
    return out


def read_csv_inferred(
    spark: SparkSession,
    paths: str | Sequence[str],
    keep_as_text: Sequence[str] = (),
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """Read CSV files and infer column types, keeping code columns as text.

    Inference would turn a drug code such as ``0301`` into the number 301,
    so columns named in ``keep_as_text`` (matched case-insensitively) are
    forced back to strings; the inferred types of the others are kept.
    ``sampling_ratio`` below 1 infers from a sample of the rows.
    """
    inferred = (
        _csv_reader(spark).option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(paths).schema
    )
    text = {c.lower() for c in keep_as_text}
    fields = [
        T.StructField(f.name, T.StringType() if f.name.lower() in text else f.dataType, True) for f in inferred.fields
    ]
    return _csv_reader(spark).schema(T.StructType(fields)).option("enforceSchema", False).csv(paths)


def read_numbered_extracts(
    spark: SparkSession,
    folder: str,
    pattern: str,
    types: Mapping[str, str],
) -> DataFrame:
    """Read a numbered series of extracts (``pattern`` is a glob such as ``extract_*.csv``) as one table.

    The files are read by one scan; the source file name is kept in
    ``source_file`` so rows can be traced back to their extract.
    """
    path = f"{folder.rstrip('/')}/{pattern}"
    df = read_csv_typed(spark, path, types)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


# Column names and types of the monthly spending extracts: the extract's own
# names, with the identity of each line kept in line_id.
SPENDING_EXTRACT_TYPES = {
    "line_id": "bigint",
    "date": "date",
    "row_id": "string",
    "row_name": "string",
    "ccg": "string",
    "bnf_code": "string",
    "actual_cost": "double",
    "items": "double",
    "quantity": "double",
    "setting": "int",
}


def read_spending_extracts(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Monthly spending extracts as spending lines under the table's column names.

    All extracts matching ``pattern`` are one typed scan, checked against
    the header by name.  The drug code stays text, so a leading zero
    survives; costs and counts with grouping commas are parsed, and ``NA`` or
    an empty field is missing.  ``row_id`` becomes ``practice_code`` and
    ``date`` becomes ``month``; ``source_file`` names the extract of each
    line.
    """
    return spending_lines(read_numbered_extracts(spark, folder, pattern, SPENDING_EXTRACT_TYPES))


def spending_lines(raw: DataFrame) -> DataFrame:
    """The columns of the monthly extracts under the spending table's names."""
    return raw.select(
        "line_id",
        F.col("row_id").alias("practice_code"),
        F.col("row_name").alias("practice_name"),
        F.col("ccg").alias("ccg_code"),
        "bnf_code",
        F.col("date").alias("month"),
        "actual_cost",
        "items",
        "quantity",
        "setting",
        "source_file",
    )


def read_by_year(
    spark: SparkSession,
    folder: str,
    pattern: str,
    types: Mapping[str, str],
    year_regex: str = r"(\d{4})",
    year_column: str = "year",
) -> DataFrame:
    """Read one file per year and stamp each row with the year found in its file name.

    ``year_regex`` is matched against the URL-decoded file name; its first
    group is the year.  All years are read by one scan.
    """
    path = f"{folder.rstrip('/')}/{pattern}"
    df = read_csv_typed(spark, path, types)
    name = F.url_decode(F.col("_metadata.file_name"))
    return df.withColumn(year_column, F.regexp_extract(name, year_regex, 1).try_cast("int"))


def read_file_sets(
    spark: SparkSession,
    pattern: str,
    types: Mapping[str, str],
    positions: Mapping[str, int] | None = None,
    year_column: str | None = None,
) -> DataFrame:
    """Read sets of CSV files whose columns may differ in order, or be missing, from set to set.

    ``pattern`` is a glob of files; the files of one folder are a set.  Sets
    with the same header are one scan.  The scans are stacked by column name
    and hold the columns of ``types``, NULL where a set lacks one.
    ``positions`` names columns by their 0-based place, whatever their header.
    ``year_column`` takes the last four digits that stand alone in the names of
    the file's folder and, failing that, of the file.  ``source_file`` is the
    file and ``source_block`` where in it the scan of a row began.

    Text is trimmed, and an empty field or ``NA`` is missing, quoted or not.
    """
    files = spark.read.format("binaryFile").load(pattern).select("path").collect()  # lists the files; none is opened
    layouts: dict[tuple, list[str]] = {}
    for folder in sorted({r["path"].rsplit("/", 1)[0] for r in files}):
        glob = f"{folder}/{pattern.rsplit('/', 1)[1]}"
        layouts.setdefault(tuple(header_columns(spark, glob)), []).append(glob)
    scans = []
    for names, paths in layouts.items():
        lower = [n.lower() for n in names]
        for name, position in (positions or {}).items():
            lower[position] = name
        raw = read_csv_typed(spark, paths, {}, lower_case=False)
        meta = [F.url_decode("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("source_block")]
        text = [F.btrim(column_at(raw, i, n)).alias(n) for i, n in enumerate(lower) if n in types]
        scan = raw.select(*text, *meta)
        present = [F.when(~F.col(n).isin("", "NA"), F.col(n)).alias(n) for n in scan.columns if n in types]
        scan = scan.select(*present, "source_file", "source_block")
        scans.append(scan.select(*[_typed(n, types[n]) for n in scan.columns if n in types], "source_file", "source_block"))
    if not scans:
        raise ValueError(f"no files match {pattern}")
    out = union_by_name(scans, fill_missing=True)
    if year_column:
        year = [F.regexp_extract(part, r"(?:.*\D)?(\d{4})(?:\D.*)?$", 1) for part in
                (F.element_at(F.split("source_file", "/"), -2), F.element_at(F.split("source_file", "/"), -1))]
        out = out.withColumn(year_column, F.coalesce(*[y.try_cast("int") for y in year]))
    missing = [n for n in types if n not in out.columns]
    return out.withColumns({n: F.lit(None).cast(types[n]) for n in missing})


def union_by_name(frames: Sequence[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Stack tables matching columns by name; ``fill_missing`` adds absent columns as NULL."""
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=fill_missing)
    return out


def drop_column_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Drop the adjacent columns from ``first`` to ``last`` inclusive, as they stand in ``df``."""
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    if j < i:
        raise ValueError(f"{last} comes before {first}")
    return df.drop(*cols[i:j + 1])


def column_at(df: DataFrame, position: int, name: str) -> Column:
    """The column at 0-based ``position`` whatever its header, renamed to ``name``."""
    return F.col(f"`{df.columns[position]}`").alias(name)


# -- boundaries ---------------------------------------------------------------

_RINGS = "array<array<array<double>>>"
_POLYGONS = "array<array<array<array<double>>>>"


def read_boundaries_geojson(spark: SparkSession, paths: str | Sequence[str], id_property: str) -> DataFrame:
    """Read GeoJSON features (one Feature object per line) as ``(id, geometry)``.

    ``geometry`` is a list of polygons, each a list of rings, each a list of
    ``[x, y]`` points: a ``Polygon`` becomes a one-element list, a
    ``MultiPolygon`` keeps its parts.  Features with no geometry keep a NULL
    geometry.  Coordinates are parsed by Spark's JSON reader on the
    executors; nothing is collected.
    """
    schema = T.StructType([
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),
        ])),
    ])
    raw = spark.read.schema(schema).option("mode", "PERMISSIVE").json(paths)
    kind = F.col("geometry.type")
    coords = F.col("geometry.coordinates")
    geometry = (
        F.when(kind == "Polygon", F.array(F.from_json(coords, _RINGS)))
        .when(kind == "MultiPolygon", F.from_json(coords, _POLYGONS))
    )
    return raw.select(F.col("properties")[id_property].alias(id_property), geometry.alias("geometry"))


def write_boundaries_geojson(boundaries: DataFrame, path: str, id_col: str = "msoa21cd") -> None:
    """Write ``(id, geometry)`` rows as GeoJSON lines (one MultiPolygon Feature per line).

    The write fails if ``path`` exists.
    """
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.create_map(F.lit(id_col), F.col(id_col)).alias("properties"),
        F.when(
            F.col("geometry").isNotNull(),
            F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")),
        ).alias("geometry"),
    ))
    boundaries.select(feature.alias("value")).write.mode("errorifexists").text(path)
