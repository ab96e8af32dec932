"""Point-in-time snapshots of each buyer's features and subsequent outcomes.

A model is trained on a snapshot whose outcome period ends by the cutoff, and applied to the snapshot at the
cutoff. The sales team's segment and the customer system's order count are excluded: both reflect the current
state and would cause target leakage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
)

from marketloom.cleaning import CleanTables
from marketloom.functions.arithmetic import total
from marketloom.functions.columns import alias_columns
from marketloom.reports.buyers import get_measures
from marketloom.sources.workspace import materialize

QUARTER_DAYS = 90


def add_years(day: date, years: int) -> date:
    """Shift a date by ``years``; February 29 always becomes February 28."""
    return day.replace(
        year=day.year + years, day=28 if (day.month, day.day) == (2, 29) else day.day
    )


def aggregate_daily_orders(tables: CleanTables) -> DataFrame:
    """Aggregate orders by buyer and ``day`` and materialize the result. Each buyer has at most one row per day."""
    grouped = tables.dated_orders.groupBy(
        "customer_id", col("transaction_date").alias("day")
    )
    return materialize(
        grouped.agg(
            total("net_revenue").alias("revenue"), *get_measures("discounted_orders")
        )
    )


class OrderHistories:
    """Daily order totals per buyer, computed once and reused across snapshots.

    Behaviour is measured in active days and log daily revenue, so that a single spike in rows, such as from
    a faulty export, is not mistaken for repeat purchasing.
    """

    def __init__(self, tables: CleanTables) -> None:
        self._days = aggregate_daily_orders(tables)
        self._consent = tables.customers.select("customer_id", "email_opt_in")

    def snapshot(self, as_of: date, outcome_end: date) -> DataFrame:
        """Return one row per buyer with an order on or before ``as_of``. Only ``later_days`` uses later orders."""
        age_days = datediff(lit(as_of), "day")
        revenue = col("revenue")
        is_observed = age_days >= 0
        log_revenue = log1p(greatest(revenue, lit(0)))
        in_last_year = is_observed & (col("day") > add_years(as_of, -1))
        buyers = (
            self._days.filter(col("day") <= outcome_end)
            .groupBy("customer_id")
            .agg(
                *alias_columns(
                    recency_days=F.min(when(is_observed, age_days)).cast("long"),
                    history_days=F.max(age_days),
                    active_days=count_if(is_observed),
                    last_year_days=count_if(in_last_year),
                    last_quarter_days=count_if(is_observed & (age_days < QUARTER_DAYS)),
                    discounted_days=count_if(
                        is_observed & (col("discounted_orders") > 0)
                    ),
                    log_values=total(when(is_observed, log_revenue)),
                    later_days=count_if(~is_observed),
                )
            )
            .filter("active_days > 0")
        )
        return buyers.join(self._consent, "customer_id", "left")


def behavioural_features() -> list[Column]:
    """Return the recency, frequency, spend, discount use and consent feature expressions for a snapshot."""
    recency = col("recency_days")
    return [
        log1p(recency),
        sqrt(recency / 365),
        log1p("history_days"),
        (recency + 1) / (col("history_days") + 1),
        log1p("active_days"),
        log1p("last_year_days"),
        log1p("last_quarter_days"),
        col("log_values") / col("active_days"),
        col("discounted_days") / col("active_days"),
        coalesce("email_opt_in", lit(False)).cast("double"),
    ]
