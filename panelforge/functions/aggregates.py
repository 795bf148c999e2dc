"""Aggregates with the panel's missing-value rules.

Spark's ``sum``/``avg``/``max`` skip NULLs.  The study's totals instead
become missing as soon as one input is missing ("strict" aggregates).  Each
strict aggregate is a pair of ordinary partial aggregates (the value and a
non-NULL count) so map-side combining still applies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_present(col: ColumnOrName) -> Column:
    """True when no row of the group has NULL in ``col``."""
    return F.count(_c(col)) == F.count(F.lit(1))


def strict_sum(col: ColumnOrName) -> Column:
    """Sum that is NULL if any input of the group is NULL."""
    c = _c(col)
    return F.when(all_present(c), F.sum(c))


def strict_avg(col: ColumnOrName) -> Column:
    c = _c(col)
    return F.when(all_present(c), F.avg(c))


def strict_max(col: ColumnOrName) -> Column:
    c = _c(col)
    return F.when(all_present(c), F.max(c))


def modal_value(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order: Column,
    out: str | None = None,
) -> DataFrame:
    """The most frequent ``value`` per ``keys``; ties go to the value seen first.

    ``order`` ranks rows (for example the stored row order); a tied value
    whose first row has the smallest ``order`` wins.  NULL counts as a value.
    Two aggregations: one per (keys, value) that counts and finds the first
    row, then one per keys that picks the winner with ``min_by`` -- no window
    over a whole group and no collect.
    """
    out = out or value
    counted = df.groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first")
    )
    return counted.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct(-F.col("_n"), F.col("_first"))).alias(out)
    )
