"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, isnull, row_number

from marketloom.functions.columns import ColumnOrName


def nulls_highest_precedence(*names: str) -> list[Column]:
    """Build precedence expressions that rank nulls first, then values in descending order."""
    return [expr for name in names for expr in (isnull(name), col(name))]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[ColumnOrName], precedence: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the highest-precedence row per key, comparing the expressions in order. Null keys are treated as equal.

    Spark also applies the window group limit before the shuffle, so each task shuffles at most one row per key,
    regardless of the number of duplicates.
    """
    window = Window.partitionBy(*keys).orderBy(*(desc(expr) for expr in precedence))
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )
