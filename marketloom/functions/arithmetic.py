"""Ratios, means and rounding for report metrics.

Money and counts are summed exactly, as decimals and integers. A ratio is then one floating-point division of
two whole numbers, so equal fractions give equal doubles: rank ties and threshold comparisons match exact
arithmetic regardless of partitioning. Null operands and zero divisors return null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, rint, signum, try_divide, when

from marketloom.functions.columns import ColumnOrName, as_column

# Digits this far past the last reported place, and relative differences this small, are floating-point noise.
_NOISE_DECIMAL_PLACES = 8
_RELATIVE_TOLERANCE = 1e-13


def _scaled(value: ColumnOrName, factor: int) -> Column:
    return (as_column(value) * lit(Decimal(factor))).cast("double")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return try_divide(_scaled(numerator, 100), _scaled(denominator, 100))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return try_divide(_scaled(part, 100 * 100), _scaled(whole, 100))


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from ``base`` to ``value``, such as period-over-period growth or ROI."""
    return percent(as_column(value) - as_column(base), base)


def mean(value: ColumnOrName) -> Column:
    """Aggregate: return the mean of amounts or counts. Spark's ``avg`` would limit a decimal mean to six places."""
    return ratio(F.sum(value), count(value))


def mean_rate(rate: ColumnOrName) -> Column:
    """Aggregate: return the mean of doubles with two decimal places, summed as whole hundredths."""
    return try_divide(F.sum(rint(as_column(rate) * 100)), count(rate) * 100)


def total(value: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return or_zero(F.sum(value))


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def to_dollars(amount: ColumnOrName) -> Column:
    """Cast an exact monetary amount to double for reporting."""
    return as_column(amount).cast("double")


def difference_with_tolerance(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``value - base`` for doubles, or exactly 0 if they are equal within floating-point tolerance."""
    difference = as_column(value) - as_column(base)
    return when(F.abs(difference) <= F.abs(base) * _RELATIVE_TOLERANCE, 0.0).otherwise(
        difference
    )


def round_half_up(value: ColumnOrName, places: int = 2) -> Column:
    """Round half away from zero, removing floating-point noise first so that it cannot affect ties."""
    return F.round(F.round(value, places + _NOISE_DECIMAL_PLACES), places).cast(
        "double"
    )


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a row-level monetary amount to integer cents."""
    return (as_column(amount) * 100).cast("long")


def rounded_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2, times: int = 1
) -> Column:
    """Return ``times * numerator / denominator`` for two whole numbers, rounded half away from zero.

    Intended for row-level metrics: it is exact like :func:`round_half_up` but avoids ``BigDecimal`` allocations.
    """
    scale_factor = 10**places
    quotient = try_divide(
        as_column(numerator) * float(times * scale_factor), denominator
    )
    return (quotient + signum(quotient) / 2).cast("long") / scale_factor
