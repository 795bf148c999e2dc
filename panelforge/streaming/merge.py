"""Idempotent merges of spending lines into keyed totals tables.

Without a transactional table format, a keyed table that absorbs batches is
kept as numbered versions in one folder:

    <root>/totals/v=<n>-<attempt>   the totals after version n
    <root>/seen/v=<n>-<attempt>     line ids first merged by version n,
                                    partitioned by the table's period key
    <root>/_log/v=<n>               one row: version, attempt, rows merged,
                                    last loaded_at merged

Version n is a pure function of version n-1 and the n-th batch.  Every
attempt at a version writes to new folders named by a fresh attempt id, and
the log row, written last, names the attempt that committed.  A batch
interrupted half way is simply redone by a new attempt (the folders of the
unfinished one are never read and never overwritten), and a batch that is
replayed (for example by a restarted stream) finds its version already
committed and is skipped.  Nothing is counted twice and nothing stored is
replaced.

A re-delivered line repeats exactly, so it falls in the same month and
fiscal year as its first copy.  Seen line ids are therefore stored by period
(the table's ``month`` or ``year`` key), and a batch reads only the seen ids
of the periods it holds: the anti-join grows with the periods a batch
touches, not with the whole history of the table.

Totals keep, per key, the number of lines and, per measure, the sum and the
count of non-NULL values, so both "NULL if any line lacks a value" and
"sum skipping NULLs" views can be read from the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import fiscal_year, trim_code
from panelforge.operators.spending import curate_lines
from panelforge.session import materialize

MEASURES = (("actual_cost", "cost"), ("items", "items"), ("quantity", "quantity"))

# Period keys by which seen line ids are stored, with their types.
PERIOD_TYPES = {"month": "date", "year": "int"}


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class VersionedTotals:
    """A keyed totals table stored as numbered versions (see module notes)."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.period = next((k for k in PERIOD_TYPES if k in self.keys), None)

    def log(self) -> DataFrame | None:
        return _try_read(self.spark, f"{self.root}/_log")

    def committed(self) -> list[int]:
        log = self.log()
        if log is None:
            return []
        return sorted(r[0] for r in log.select("version").distinct().collect())

    def latest(self, below: int | None = None) -> int | None:
        vs = [v for v in self.committed() if below is None or v < below]
        return vs[-1] if vs else None

    def attempts(self) -> dict[int, str]:
        """Committed version -> the attempt id whose folders hold it."""
        log = self.log()
        if log is None:
            return {}
        return {r["version"]: r["attempt"] for r in log.select("version", "attempt").collect()}

    def totals(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/totals/v={version}-{self.attempts()[version]}")

    def seen_ids(self, below: int, periods: Sequence | None = None) -> DataFrame | None:
        """Line ids merged by versions before ``below``, with their period.

        With ``periods`` only those periods are read (NULL included when it
        is listed); the filter on the partition column prunes the folders of
        every other period.
        """
        done = {v: a for v, a in self.attempts().items() if v < below}
        if not done:
            return None
        paths = [f"{self.root}/seen/v={v}-{a}" for v, a in sorted(done.items())]
        if self.period is None:
            return self.spark.read.parquet(*paths).select("line_id")
        p = self.period
        # read as one table under seen/, so both the version and the period
        # folders are partitions and the period filter prunes folders
        seen = (
            self.spark.read.option("basePath", f"{self.root}/seen")
            .schema(f"line_id bigint, {p} {PERIOD_TYPES[p]}")
            .parquet(*paths)
        )
        if periods is not None:
            dated = [v for v in periods if v is not None]
            keep = F.col(p).isin(dated) if dated else F.lit(False)
            if len(dated) < len(periods):
                keep = keep | F.col(p).isNull()
            seen = seen.where(keep)
        return seen.select("line_id", p)

    def last_loaded_at(self):
        log = self.log()
        if log is None:
            return None
        return log.agg(F.max("last_loaded_at")).first()[0]

    def unseen(self, lines: DataFrame, below: int) -> DataFrame:
        """The lines whose ids no version before ``below`` has merged."""
        p = self.period
        periods = None if p is None else [r[0] for r in lines.select(p).distinct().collect()]
        seen = self.seen_ids(below=below, periods=periods)
        if seen is None:
            return lines
        if p is None:
            return lines.join(seen, "line_id", "left_anti")
        s = seen.select(F.col("line_id").alias("_sid"), F.col(p).alias("_sp"))
        return lines.join(s, (F.col("line_id") == F.col("_sid")) & F.col(p).eqNullSafe(F.col("_sp")), "left_anti")

    def merge(self, lines: DataFrame, version: int) -> bool:
        """Merge keyed lines (already projected to keys + measures) as ``version``.

        Returns False when the version was already committed.
        """
        if version in self.committed():
            return False
        p = self.period
        once = [c for c in lines.columns if c != "loaded_at"]
        batch = self.unseen(lines.groupBy(*once).agg(F.max("loaded_at").alias("loaded_at")), below=version)
        batch = materialize(batch)
        delta = batch.groupBy(*self.keys).agg(
            F.count(F.lit(1)).alias("lines"),
            *[F.sum(src).alias(f"{dst}_sum") for src, dst in MEASURES],
            *[F.count(src).alias(f"{dst}_n") for src, dst in MEASURES],
        )
        prev = self.totals(self.latest(below=version))
        merged = delta if prev is None else self._combine(prev, delta)
        attempt = uuid.uuid4().hex[:12]
        merged.write.mode("errorifexists").parquet(f"{self.root}/totals/v={version}-{attempt}")
        seen_out = batch.select("line_id", *([p] if p is not None else [])).write.mode("errorifexists")
        if p is not None:
            seen_out = seen_out.partitionBy(p)
        seen_out.parquet(f"{self.root}/seen/v={version}-{attempt}")
        stats = batch.agg(F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at")).first()
        self.spark.createDataFrame(
            [(version, attempt, stats["rows"], stats["last_loaded_at"])],
            "version int, attempt string, rows long, last_loaded_at timestamp_ntz",
        ).write.mode("errorifexists").parquet(f"{self.root}/_log/v={version}")
        return True

    def _combine(self, prev: DataFrame, delta: DataFrame) -> DataFrame:
        a = prev.select(*[F.col(k).alias(f"_a_{k}") for k in self.keys], *[F.col(c).alias(f"a_{c}") for c in self._vals()])
        b = delta.select(*[F.col(k).alias(f"_b_{k}") for k in self.keys], *[F.col(c).alias(f"b_{c}") for c in self._vals()])
        cond = None
        for k in self.keys:
            c = F.col(f"_a_{k}").eqNullSafe(F.col(f"_b_{k}"))
            cond = c if cond is None else cond & c
        j = a.join(b, cond, "full_outer")
        # the key comes from whichever side has the row
        has_a = F.col("a_lines").isNotNull()
        keys = [F.when(has_a, F.col(f"_a_{k}")).otherwise(F.col(f"_b_{k}")).alias(k) for k in self.keys]

        def add(c: str):
            x, y = F.col(f"a_{c}"), F.col(f"b_{c}")
            return F.when(x.isNull() & y.isNull(), F.lit(None)).otherwise(
                F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))
            ).alias(c)

        return j.select(*keys, *[add(c) for c in self._vals()])

    @staticmethod
    def _vals() -> list[str]:
        return ["lines", *[f"{d}_sum" for _, d in MEASURES], *[f"{d}_n" for _, d in MEASURES]]


def strict_view(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Totals that are NULL when any merged line lacked the measure."""
    return totals.select(
        *keys,
        *[F.when(F.col(f"{d}_n") == F.col("lines"), F.col(f"{d}_sum")).alias(d) for _, d in MEASURES],
    )


def skip_null_view(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Line counts and sums that skip NULLs (NULL only when every line lacked the measure)."""
    return totals.select(
        *keys,
        F.col("lines").cast("long").alias("lines"),
        *[F.when(F.col(f"{d}_n") > 0, F.col(f"{d}_sum")).alias(d) for _, d in MEASURES],
    )


MONTH_KEYS = ("practice_code", "month", "bnf_code")
YEAR_KEYS = ("practice_code", "year")


def monthly_keyed(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line_id",
        trim_code("practice_code").alias("practice_code"),
        "month",
        "bnf_code",
        "loaded_at",
        *[src for src, _ in MEASURES],
    )


def yearly_keyed(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line_id",
        trim_code("practice_code").alias("practice_code"),
        fiscal_year("month").alias("year"),
        "loaded_at",
        *[src for src, _ in MEASURES],
    )


def merge_in_load_batches(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    keys: Sequence[str] = MONTH_KEYS,
    period: str = "year",
) -> VersionedTotals:
    """Merge lines into the totals at ``root`` one load period at a time, in load order.

    What is merged depends on the line ids alone: every line not seen before
    is added, whenever it was loaded, so a later delivery may hold new lines
    of a period that was merged already.  The new lines of each load period
    (``'year'`` or ``'month'`` of ``loaded_at``, those without a load time
    last) become the next version.  Merging the same lines again adds none.
    """
    table = VersionedTotals(spark, root, keys)
    keyed = (monthly_keyed if tuple(keys) == MONTH_KEYS else yearly_keyed)(lines)
    trunc = F.date_trunc(period, F.col("loaded_at").cast("timestamp"))
    keyed = keyed.withColumn("_period", F.date_format(trunc, "yyyyMM").cast("int"))
    version = (table.latest() or 0) + 1
    found = [r[0] for r in table.unseen(keyed, below=version).select("_period").distinct().collect()]
    for i, p in enumerate(sorted(found, key=lambda p: (p is None, p))):
        table.merge(keyed.where(F.col("_period").eqNullSafe(F.lit(p))).drop("_period"), version + i)
    return table


def append_unseen_lines(spark: SparkSession, lines: DataFrame, target: str) -> int:
    """Append curated lines whose line_id is not yet in the year-partitioned table ``target``.

    A repeated line has the same fiscal year as its stored copy, so only the
    stored years the new lines fall in are read (the filter on the partition
    column prunes the others).  Returns the number of lines the table holds
    afterwards.
    """
    cur = curate_lines(lines)
    existing = _try_read(spark, target)
    if existing is None:
        new = cur
    else:
        # the years of the raw months, without the de-duplication shuffle
        found = [r[0] for r in lines.select(fiscal_year("month", 2022, 2025).alias("y")).distinct().collect()]
        dated = [y for y in found if y is not None]
        keep = F.col("year").isin(dated) if dated else F.lit(False)
        if len(dated) < len(found):
            keep = keep | F.col("year").isNull()
        stored = existing.where(keep).select(F.col("line_id").alias("_sid"), F.col("year").alias("_sy"))
        match = (F.col("line_id") == F.col("_sid")) & F.col("year").eqNullSafe(F.col("_sy"))
        new = cur.join(stored, match, "left_anti")
    new.write.mode("append").partitionBy("year").parquet(target)
    return spark.read.parquet(target).count()
