"""Practice smoking registers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions.columns import finite, safe_ratio, to_number


def practice_prevalence(register: DataFrame, smokers_position: int = 3) -> DataFrame:
    """Smoking prevalence per practice register row.

    The smoker count is taken from the register's column at
    ``smokers_position`` (0-based, the fourth column as published) whatever
    its name.  The list size is parsed after removing thousands commas; a
    missing or non-numeric list size counts as 0.  prevalence = smokers /
    list size, 0 for a positive count over an empty list, NULL for 0/0 or a
    missing count.
    """
    smokers_col = register.columns[smokers_position]
    list_size = F.coalesce(to_number("list_size_15plus"), F.lit(0.0))
    smokers = finite(F.col(smokers_col).cast("double"))
    return register.select(
        "year",
        "practice_code",
        smokers.alias("smokers"),
        list_size.alias("list_size"),
    ).withColumn("prevalence", safe_ratio("smokers", "list_size"))
