"""Helpers for aliasing columns and building predicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword, preserving order: ``df.select(*alias_columns(total=a + b))``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def equals_any(column: str, values: Sequence) -> Column:
    """Build ``isin`` as ORed equality predicates, so Parquet checks each against page-level min/max statistics."""
    if len(values) < 2:
        return col(column) == values[0] if values else lit(False)
    mid = len(values) // 2
    return equals_any(column, values[:mid]) | equals_any(column, values[mid:])
