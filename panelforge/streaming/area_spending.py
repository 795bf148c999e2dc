"""Middle-area spending that is kept up to date as lines arrive.

A delivery of lines changes the totals of some practices in some years.  Their
patients live in some small areas, and these belong to some middle areas.  Only
the area-years that a delivery reaches are computed again, each from the totals
of all its practices; all others are taken over as stored.

    <root>/practices   totals per practice and year, as numbered versions
    <root>/areas/v=<n>-<attempt>   area amounts that belong to version n
    <root>/_areas/v=<n>            names the attempt that was finished

A run that stopped half way is made up for by the next one: it compares the
practice totals with those that the last finished area amounts belong to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import contains_english, trim_code
from panelforge.operators import apportion
from panelforge.session import materialize
from panelforge.streaming.merge import YEAR_KEYS, VersionedTotals, _try_read, merge_in_load_batches, strict_view


def reached_areas(changed: DataFrame, shares: DataFrame, links: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """(msoa_code, year) of every middle area in which patients of a changed (practice_code, year) live."""
    homes = shares.select(trim_code("practice_code").alias("practice_code"), "year", "lsoa_code").distinct()
    small = homes.join(changed, homes["practice_code"].eqNullSafe(changed["practice_code"]) & homes["year"].eqNullSafe(changed["year"]), "left_semi")
    return (small.join(links, F.col("lsoa_code") == F.col("old_code")).join(hierarchy, F.col("new_code") == F.col("lsoa21cd"))
            .where(contains_english("msoa21cd")).select(F.col("msoa21cd").alias("msoa_code"), "year").distinct())


class AreaSpending:
    """Stored spending per middle area and year at ``root``, refreshed from spending lines."""

    def __init__(self, spark: SparkSession, root: str, years: tuple[int, int] = (2022, 2025)):
        self.spark, self.root, self.years = spark, root.rstrip("/"), years
        self.practices = VersionedTotals(spark, f"{self.root}/practices", YEAR_KEYS)

    def _finished(self) -> tuple[int, str] | None:
        log = _try_read(self.spark, f"{self.root}/_areas")
        last = log and log.orderBy(F.desc("version")).select("version", "attempt").first()
        return tuple(last) if last else None

    def amounts(self) -> DataFrame | None:
        """The stored amounts, one row per middle area and year; None before the first refresh."""
        last = self._finished()
        return last and self.spark.read.parquet(f"{self.root}/areas/v={last[0]}-{last[1]}")

    def refresh(self, lines: DataFrame, registrations: DataFrame, code_changes: DataFrame, hierarchy: DataFrame) -> int:
        """Take in the lines not seen before; returns how many area-years were computed again.

        ``lines`` may hold all lines so far or new ones only.  The other tables
        must stay as they were in earlier runs.  Without new lines nothing is
        written.
        """
        merge_in_load_batches(self.spark, lines, self.practices.root, YEAR_KEYS)
        version, last = self.practices.latest() or 0, self._finished()
        if last and last[0] == version:
            return 0
        shares = apportion.registration_shares(registrations)
        links = apportion.level_links(code_changes, "LSOA")
        totals = self.practices.totals(version) if version else self._no_totals()
        if last is None:
            fresh = materialize(self._compute(shares, totals, code_changes, hierarchy))
            amounts, n = fresh, fresh.count()
        else:
            before = self.practices.totals(last[0]) if last[0] else self._no_totals()
            same = (before["practice_code"].eqNullSafe(totals["practice_code"]) & before["year"].eqNullSafe(totals["year"])
                    & (before["lines"] == totals["lines"]))  # a new line always adds to the number of lines
            changed = totals.join(before, same, "left_anti").select("practice_code", "year")
            reached = materialize(reached_areas(changed, shares, links, hierarchy))
            # Every small area with a part in a reached area, and so every practice that adds to it.
            small = (reached.join(hierarchy, F.col("msoa_code") == F.col("msoa21cd")).join(links, F.col("lsoa21cd") == F.col("new_code"))
                     .select(F.col("old_code").alias("lsoa_code"), "year").distinct())
            fresh = self._compute(shares.join(small, ["lsoa_code", "year"], "left_semi"), totals, code_changes, hierarchy)
            key = ["msoa_code", "year"]
            amounts, n = self.amounts().join(reached, key, "left_anti").unionByName(fresh.join(reached, key, "left_semi")), reached.count()
        attempt = uuid.uuid4().hex[:12]
        amounts.write.parquet(f"{self.root}/areas/v={version}-{attempt}")
        self.spark.createDataFrame([(version, attempt)], "version int, attempt string").write.parquet(f"{self.root}/_areas/v={version}")
        return n

    def _compute(self, shares: DataFrame, totals: DataFrame, code_changes: DataFrame, hierarchy: DataFrame) -> DataFrame:
        small = apportion.apportion_amounts(shares, strict_view(totals, YEAR_KEYS))
        return apportion.rollup_amounts(small, code_changes, hierarchy, years=self.years)

    def _no_totals(self) -> DataFrame:
        return self.spark.createDataFrame(
            [], "practice_code string, year int, lines long, cost_sum double, items_sum double, quantity_sum double, cost_n long, items_n long, quantity_n long")
