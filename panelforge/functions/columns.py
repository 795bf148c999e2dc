"""Column expressions with the study's parsing and missing-value rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fiscal_year(date: ColumnOrName, first: int = 2022, last: int = 2025, start_month: int = 4) -> Column:
    """Label a date with the fiscal year it falls in.

    A fiscal year starts on the first day of ``start_month`` and is labelled
    by the calendar year it ends in (2022 = April 2021 to March 2022).  Years
    outside ``first..last`` and NULL dates give NULL.
    """
    shift = 13 - start_month if start_month > 1 else 0
    y = F.year(F.add_months(_c(date), shift))
    return F.when(y.between(first, last), y).cast("int")


def trim_code(col: ColumnOrName) -> Column:
    """Strip leading and trailing white space, keeping case and NULL."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def finite(col: ColumnOrName) -> Column:
    """NaN and infinities become NULL (the panel treats them as missing)."""
    c = _c(col)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


#: Digits with an optional sign, point and exponent; Spark's cast would also take "12d" or "3f".
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def to_number(col: ColumnOrName) -> Column:
    """Parse text as a number after removing thousands commas; bad text is NULL."""
    plain = F.regexp_replace(F.trim(_c(col).cast("string")), ",", "")
    return finite(F.when(plain.rlike(NUMBER), plain).try_cast("double"))


def sentinel_to_zero(col: ColumnOrName, sentinel: str = "-") -> Column:
    """Read a suppression mark as 0, otherwise parse as :func:`to_number`."""
    c = _c(col)
    return F.when(F.trim(c) == sentinel, F.lit(0.0)).otherwise(to_number(c))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den where a positive numerator over 0 gives 0 and 0/0 gives NULL."""
    n, d = _c(num), _c(den)
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.when(n > 0, F.lit(0.0)).otherwise(F.lit(None).cast("double")))
        .otherwise(n / d)
    )


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, NULL when either side is NULL or the divisor is 0."""
    n, d = _c(num), _c(den)
    return F.when(d != 0, n / d)


def contains_english(col: ColumnOrName, marker: str = "E") -> Column:
    """True when the code contains the marker anywhere (NULL codes are dropped by filters)."""
    return F.instr(_c(col), marker) > 0


def round_half_even(col: ColumnOrName, places: int = 3) -> Column:
    return F.bround(_c(col), places)


def other_than(col: ColumnOrName, value) -> Column:
    """Filter predicate keeping rows whose ``col`` differs from ``value``.

    Rows with a NULL ``col`` are dropped as well (the comparison is NULL),
    which is how the study removes a named unit before profiling.
    """
    return _c(col) != F.lit(value)
