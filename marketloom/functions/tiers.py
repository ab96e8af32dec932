"""Bin numeric values into labelled tiers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, when

from marketloom.functions.columns import ColumnOrName, as_column

TierRule = tuple[Callable[[Column, float], Column], float | Column, str]


class Tiers:
    """Ordered ``(comparison, threshold, label)`` rules. The first match sets the label; nulls get ``otherwise``."""

    def __init__(self, *steps: TierRule, otherwise: str) -> None:
        self.steps = steps
        self.otherwise = otherwise
        self.labels = [label for _, _, label in steps] + [otherwise]

    def label(self, value: ColumnOrName) -> Column:
        value = as_column(value)
        (compare, threshold, label), *remaining_steps = self.steps
        case_expr = when(compare(value, threshold), label)
        for compare, threshold, label in remaining_steps:
            case_expr = case_expr.when(compare(value, threshold), label)
        return case_expr.otherwise(self.otherwise)

    def position(self, label: ColumnOrName) -> Column:
        """Return a sort key that puts labels in rule order."""
        return array_position(lit(self.labels), as_column(label))
