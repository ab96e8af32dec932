"""Predict each customer's revenue for the next year as expected order days times revenue per order day.

Each customer has a daily order probability and, on days without an order, a probability of churning permanently. The
joint distribution of these probabilities is estimated from order histories up to the cutoff, starting from a prior.
The same model therefore handles a month or a decade of history, relying more on the prior when data is sparse.
Time is measured in volume-adjusted days, so that a seasonal peak is not mistaken for a high order frequency.
"""

from __future__ import annotations

from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    rint,
    struct,
    try_divide,
    when,
)

from marketloom.cleaning import Source, clean_tables
from marketloom.functions.arithmetic import to_dollars, total
from marketloom.functions.columns import alias_columns
from marketloom.models.evaluation import revenue_errors, store_with_metrics
from marketloom.models.snapshots import add_years, aggregate_daily_orders
from marketloom.operators.summaries import create_dataframe, window_aggregate
from marketloom.sources.workspace import materialize

DEFAULT_CUTOFF = date(2023, 12, 31)

# Latent customer classes: every combination of daily order probability and expected idle days before churn.
_ORDER_PROBABILITY_GRID = 1 / (1 + np.exp(-np.arange(-8, 5.5, 0.5)))
_LIFETIME_GRID = np.array([30.0, 90, 270, 810, 2430, 7290])
# The centre of the lifetime prior, in days, and its strength as a pseudo-count of customers.
_PRIOR_LIFETIME, _PRIOR_CUSTOMERS = 550, 100
_EM_ITERATIONS = 50
# Histories are binned by log count, with this many cells per log unit. The date range bounds the number of cells.
_CELLS_PER_LOG = 6
_CELL_KEYS = ["repeats", "idle_between", "idle_since"]

# Prior weights, in order days, for shrinking a customer's daily value towards the population mean and a single
# year's value towards the customer's lifetime mean.
_POPULATION_PRIOR_WEIGHT = 3
_HISTORY_PRIOR_WEIGHT = 10
# Values are averaged under a Cauchy loss: a day worth this multiple of the customer's typical day gets half weight.
_HALF_WEIGHT_FACTOR = 30
_DAYS_PER_YEAR = 365


def _build_buyer_features(daily_orders: DataFrame, cutoff: date) -> DataFrame:
    """Return history, weighted values for three periods, and last and next year's revenue per buyer at the cutoff."""
    day = col("day")
    age = datediff(lit(cutoff), "day")
    revenue = col("revenue")
    is_observed = day <= cutoff
    value = to_dollars(greatest(revenue, lit(0)))
    log_value = when(is_observed, log1p(value))
    global_log_mean = daily_orders.agg(avg(log_value)).first()[0] or 0.0
    log_sum, day_count = (
        window_aggregate(agg_func(log_value), "customer_id")
        for agg_func in (F.sum, F.count)
    )
    typical_value = exp(
        (log_sum + _POPULATION_PRIOR_WEIGHT * global_log_mean)
        / (day_count + _POPULATION_PRIOR_WEIGHT)
    )
    weighted = daily_orders.withColumn(
        "weight", 1 / (1 + F.pow(value / typical_value / _HALF_WEIGHT_FACTOR, 2))
    )

    def in_year(offset: int) -> Column:
        return (day > add_years(cutoff, offset - 1)) & (
            day <= add_years(cutoff, offset)
        )

    def sum_weighted_values(in_period: Column) -> Column:
        weight = when(in_period, col("weight"))
        return struct(*alias_columns(total=total(weight * value), days=total(weight)))

    aggregations = alias_columns(
        active_days=count_if(is_observed),
        first_age=F.max(age),
        last_age=F.min(when(is_observed, age)),
        ever=sum_weighted_values(is_observed),
        last_year=sum_weighted_values(in_year(0)),
        year_before=sum_weighted_values(in_year(-1)),
        last_year_revenue=to_dollars(total(when(in_year(0), revenue))),
        actual_revenue=to_dollars(total(when(in_year(1), revenue))),
    )
    return weighted.groupBy("customer_id").agg(*aggregations).filter("active_days > 0")


def _history_cells(daily_orders: DataFrame, cutoff: date) -> dict[str, Column]:
    """Return a buyer's cell keys: binned repeat days and volume-adjusted idle days between and since orders."""
    age = datediff(lit(cutoff), "day")
    volumes = dict(
        daily_orders.filter(age.between(0, _DAYS_PER_YEAR - 1))
        .groupBy(age)
        .count()
        .collect()
    )
    relative_volume = np.ones(_DAYS_PER_YEAR)
    if volumes:
        observed = np.bincount(list(volumes), list(volumes.values()))
        relative_volume[: len(observed)] = observed / observed.mean()
    elapsed = lit([0.0, *relative_volume.cumsum().tolist()])

    def to_adjusted_days(age: Column) -> Column:
        return age - age % _DAYS_PER_YEAR + elapsed[age % _DAYS_PER_YEAR]

    repeats = col("active_days") - 1
    idle_since = to_adjusted_days(col("last_age"))
    idle_between = greatest(
        to_adjusted_days(col("first_age")) - idle_since - repeats, lit(0.0)
    )
    return {
        name: rint(log1p(count) * _CELLS_PER_LOG)
        for name, count in zip(_CELL_KEYS, (repeats, idle_between, idle_since))
    }


def _estimate_order_days(cells: np.ndarray, customer_counts: np.ndarray) -> np.ndarray:
    """Fit the latent class weights by expectation maximisation and return each cell's expected order days."""
    repeats, idle_between, idle_since = np.expm1(cells.T / _CELLS_PER_LOG)[
        :, :, None, None
    ]
    p_order = _ORDER_PROBABILITY_GRID
    p_churn = (1 - p_order) / _LIFETIME_GRID[:, None]
    p_idle = 1 - p_order - p_churn
    history_log_likelihood = repeats * np.log(p_order) + idle_between * np.log(p_idle)
    history_likelihood = np.exp(
        history_log_likelihood - history_log_likelihood.max(axis=(1, 2), keepdims=True)
    )
    active_likelihood = history_likelihood * p_idle**idle_since
    likelihood = active_likelihood + (
        history_likelihood - active_likelihood
    ) * p_churn / (1 - p_idle)

    prior = np.exp(-(np.log(_LIFETIME_GRID / _PRIOR_LIFETIME) ** 2) / 2)[
        :, None
    ] * np.ones_like(p_order)
    weights = prior = prior / prior.sum()
    for _ in range(_EM_ITERATIONS):
        counts = (
            weights
            * np.tensordot(
                customer_counts / np.tensordot(likelihood, weights), likelihood, 1
            )
            + prior
        )
        counts += _PRIOR_CUSTOMERS * np.outer(
            prior.sum(axis=1), counts.sum(axis=0) / counts.sum()
        )
        weights = counts / counts.sum()
    expected_days = p_order * (1 - (1 - p_churn) ** _DAYS_PER_YEAR) / p_churn
    return np.tensordot(active_likelihood, weights * expected_days) / np.tensordot(
        likelihood, weights
    )


def _value_per_day(buyers: DataFrame) -> Column:
    def shrink_mean(
        period: str, prior_mean: Column | float, prior_weight: int
    ) -> Column:
        return (col(f"{period}.total") + prior_weight * prior_mean) / (
            col(f"{period}.days") + prior_weight
        )

    population_sums = (
        F.sum(col(f"ever.{field}") / col("active_days")) for field in ("total", "days")
    )
    lifetime_mean = shrink_mean(
        "ever",
        buyers.agg(try_divide(*population_sums)).first()[0] or 0.0,
        _POPULATION_PRIOR_WEIGHT,
    )
    recent, previous = (
        shrink_mean(period, lifetime_mean, _HISTORY_PRIOR_WEIGHT)
        for period in ("last_year", "year_before")
    )
    # Extrapolate in proportion to order frequency: an account that orders daily can only grow by spending more per day.
    return greatest(
        recent + (recent - previous) * col("last_year.days") / _DAYS_PER_YEAR, lit(0.0)
    )


def value_scores(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each buyer's predicted net revenue for the year after ``cutoff``, with actual and prior-year revenue."""
    daily_orders = aggregate_daily_orders(clean_tables(spark, source))
    buyers = materialize(
        _build_buyer_features(daily_orders, cutoff).withColumns(
            _history_cells(daily_orders, cutoff)
        )
    )
    histogram = np.array(
        sorted(buyers.groupBy(*_CELL_KEYS).count().collect()), float
    ).reshape(-1, len(_CELL_KEYS) + 1)
    cells = histogram[:, :-1]
    customer_counts = histogram[:, -1]
    estimates = np.column_stack(
        [cells, _estimate_order_days(cells, customer_counts)]
    ).tolist()
    estimates = create_dataframe(
        spark,
        estimates,
        ", ".join(f"{name} double" for name in (*_CELL_KEYS, "expected_days")),
    )
    predicted = (col("expected_days") * _value_per_day(buyers)).alias(
        "predicted_revenue"
    )
    scored = buyers.join(broadcast(estimates), _CELL_KEYS)
    return scored.select(
        "customer_id", "last_year_revenue", "actual_revenue", predicted
    )


def customer_value_prediction(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Store and return next year's predicted revenue per buyer; write errors to the log and a ``_quality`` table."""
    compute_metrics = partial(revenue_errors, predicted="predicted_revenue")
    return store_with_metrics(
        value_scores(spark, source, cutoff),
        compute_metrics,
        output_dir,
        "customer_value_prediction",
    )
