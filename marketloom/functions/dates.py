"""Date arithmetic.

Cleaning accepts only four-digit years, so a table with one row per day never exceeds 3.7 million rows, regardless of
input size. Such *calendar-sized* tables are safe to broadcast or to sort in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    substring,
    trunc,
    unix_date,
    unix_seconds,
    when,
    year,
)

from marketloom.functions.columns import ColumnOrName, as_column


def month_start(date_column: ColumnOrName) -> Column:
    return trunc(date_column, "month")


def month_label(date_column: ColumnOrName) -> Column:
    """Format the month as ``'YYYY-MM'``, which sorts chronologically."""
    return substring(as_column(date_column).cast("string"), 1, 7)


def month_number(date_column: ColumnOrName) -> Column:
    """Return the month index since year 0. Subtracting two indexes gives the difference in calendar months."""
    return year(date_column) * 12 + month(date_column) - 1


def completed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count whole months from ``start`` to a later ``end``. Unlike ``months_between``, Jan 31 to Feb 29 gives 0."""
    return (
        month_number(end)
        - month_number(start)
        - (dayofmonth(end) < dayofmonth(start)).cast("int")
    )


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count whole years between two dates, negative if ``start`` is after ``end``."""
    is_ordered = as_column(start) <= as_column(end)
    months = when(is_ordered, completed_months(start, end)).otherwise(
        -completed_months(end, start)
    )
    return (months / 12).cast("int")


def day_range_window(
    date_column: ColumnOrName, start: int, end: int, *partition_keys: ColumnOrName
) -> WindowSpec:
    """Build a window from ``start`` to ``end`` days relative to each row. Rows with null dates form their own frame."""
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(unix_date(date_column))
        .rangeBetween(start, end)
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
