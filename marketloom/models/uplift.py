"""Estimate the causal effect (uplift) of email on purchase probability.

Subscribers differ from other customers, and campaigns cluster in busy seasons, so either comparison alone is
confounded. This module uses difference-in-differences: only subscribers get email, so if it is effective, the *gap*
in purchase rate between subscribers and similar non-subscribers must widen in months with more campaigns.
Customers are compared only within a *cell*, defined by the number of months with an order and of months inactive.
A smooth surface over these two variables is fitted to the cell effects, so that sparse cells borrow strength from
the others. The estimate is causal only if no confounder affects both the gap and the email volume.
"""

from __future__ import annotations

from datetime import date
from operator import eq, le

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    countDistinct,
    explode,
    get,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from marketloom.cleaning import DEFAULT_AS_OF, CleanTables, Source, clean_tables
from marketloom.functions.arithmetic import or_zero, total
from marketloom.functions.columns import alias_columns
from marketloom.functions.dates import month_number
from marketloom.functions.tiers import Tiers
from marketloom.operators.summaries import window_aggregate
from marketloom.sources.scratch import store
from marketloom.sources.workspace import materialize

# Stratify by the number of months with an order so far, and by the months since the last order or signup.
FREQUENCY_TIERS = Tiers(
    (eq, 0, "never bought"),
    (eq, 1, "bought once"),
    (le, 3, "occasional"),
    otherwise="regular",
)
RECENCY_TIERS = Tiers((le, 3, "recent"), (le, 12, "cooling"), otherwise="lapsed")
_STRATUM = ["frequency", "recency"]
_CELL = ["months_bought", "months_quiet"]
_COUNT_COLUMNS = ("subscribers", "others", "subscriber_orders", "other_orders")

# Lookback window for the current email volume and purchase rates.
CURRENT_MONTHS = 12

# Sample size, in customer-months, at which a cell's purchase rate has the same weight as its stratum's.
_STRATUM_PRIOR_WEIGHT = 200

# Significance threshold, in standard errors, for testing all cells of a five-term surface at a 5% family-wise error
# rate (Scheffe's method: the square root of the 95% quantile of chi-squared with five degrees of freedom).
_CRITICAL_VALUE = 3.327


def _build_inactivity_periods(tables: CleanTables, as_of: date) -> DataFrame:
    """Split each customer's time since signup at order months into periods from ``start`` to ``next_order``, if any."""
    orders = tables.orders.filter(col("transaction_date") <= as_of)
    order_months = orders.select(
        "customer_id", month_number("transaction_date").alias("month")
    )
    # A customer has at most one entry per calendar month, however many orders they placed.
    sorted_months = sort_array(collect_list("month"))
    histories = (
        order_months.distinct()
        .groupBy("customer_id")
        .agg(sorted_months.alias("months"))
    )
    customers = tables.customers.join(histories, "customer_id", "left").select(
        "customer_id",
        "email_opt_in",
        *alias_columns(
            months=coalesce("months", array()),
            joined=coalesce(month_number("signup_date"), array_min("months")),
        ),
    )
    months_after_signup = F.filter("months", lambda month: month > col("joined"))
    periods = customers.withColumn("later", months_after_signup).select(
        "*", posexplode(array_prepend("later", col("joined"))).alias("index", "start")
    )
    months_bought = size("months") - size("later") + col("index")
    return periods.select(
        "customer_id",
        "email_opt_in",
        "start",
        *alias_columns(next_order=get("later", "index"), months_bought=months_bought),
    )


def _purchase_rates(periods: DataFrame, last_month: Column) -> DataFrame:
    """Count subscribers and non-subscribers, and how many of each ordered, per cell and month."""
    # Aggregate identical periods before exploding them into months, so the row count does not scale with customers.
    observed = periods.filter(col("start") < last_month)
    period_counts = observed.groupBy(
        "email_opt_in", "months_bought", "start", "next_order"
    ).count()
    months = period_counts.withColumn(
        "month", explode(sequence(col("start") + 1, coalesce("next_order", last_month)))
    )
    is_subscriber = col("email_opt_in")
    has_order = col("month") == col("next_order")
    customer_count = col("count")
    return months.groupBy(
        "months_bought", (col("month") - col("start")).alias("months_quiet"), "month"
    ).agg(
        *alias_columns(
            subscribers=total(when(is_subscriber, customer_count)).cast("double"),
            others=total(when(~is_subscriber, customer_count)).cast("double"),
            subscriber_orders=total(when(is_subscriber & has_order, customer_count)),
            other_orders=total(when(~is_subscriber & has_order, customer_count)),
        )
    )


def _with_stratum(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {
            "frequency": FREQUENCY_TIERS.label("months_bought"),
            "recency": RECENCY_TIERS.label("months_quiet"),
        }
    )


def _compute_cell_statistics(rates: DataFrame, last_month: Column) -> DataFrame:
    """Compute each cell's sufficient statistics for regressing its monthly gap on ``volume``, and its current counts.

    Months are weighted by the precision of their gap estimate.
    """
    subscribers = col("subscribers")
    non_subscribers = col("others")
    volume = col("volume")
    weight = or_zero(
        try_divide(subscribers * non_subscribers, subscribers + non_subscribers)
    )
    rate_gap = or_zero(
        try_divide("subscriber_orders", subscribers)
        - try_divide("other_orders", non_subscribers)
    )

    def sum_centered_products(x: Column, y: Column) -> Column:
        uncentered_sum = F.sum(weight * x * y)
        return uncentered_sum - try_divide(
            F.sum(weight * x) * F.sum(weight * y), F.sum(weight)
        )

    volume_varies = sum_centered_products(volume, volume) > 1e-9 * F.sum(weight)
    aggregates = alias_columns(
        variation=when(volume_varies, sum_centered_products(volume, volume)),
        covariation=when(volume_varies, sum_centered_products(volume, rate_gap)),
        ever_seen=F.sum(subscribers + non_subscribers),
        ever_ordered=F.sum(col("subscriber_orders") + col("other_orders")),
        **{
            name: total(when(_is_current(last_month), col(name)))
            for name in _COUNT_COLUMNS
        },
    )
    return _with_stratum(rates.groupBy(_CELL).agg(*aggregates))


def _is_current(last_month: Column) -> Column:
    return col("month") > last_month - CURRENT_MONTHS


def _stratum_rates(cells: DataFrame) -> DataFrame:
    totals = cells.groupBy(_STRATUM).agg(
        *(
            F.sum(name).alias(name)
            for name in (*_COUNT_COLUMNS, "ever_seen", "ever_ordered")
        )
    )
    rates = alias_columns(
        subscriber_rate=try_divide("subscriber_orders", "subscribers"),
        other_rate=try_divide("other_orders", "others"),
        typical_rate=try_divide(
            window_aggregate(F.sum("other_orders")), window_aggregate(F.sum("others"))
        ),
        lasting_rate=(col("ever_ordered") + 0.5) / (col("ever_seen") + 1),
    )
    return totals.select(*_STRATUM, *rates)


def _smoothed_cell_rate(orders: str, customers: str, stratum_rate: str) -> Column:
    return (or_zero(orders) + _STRATUM_PRIOR_WEIGHT * col(stratum_rate)) / (
        or_zero(customers) + _STRATUM_PRIOR_WEIGHT
    )


def _fit_effect_surface(cells: DataFrame) -> tuple[Column, Column]:
    """Estimate each cell's slope of gap on volume, and its standard error, by weighted least squares over all cells."""
    # Cumulative counts now exceed most of those observed, so use a saturating term to avoid extrapolating.
    frequency = 1 - 1 / (1 + col("months_bought"))
    recency = log(greatest("months_quiet", lit(1)))
    terms = [
        lit(1.0),
        (frequency == 0).cast("double"),
        frequency,
        recency,
        frequency * recency,
    ]
    rate = _smoothed_cell_rate("ever_ordered", "ever_seen", "lasting_rate")
    cells = cells.withColumns({"terms": array(*terms), "noise": rate * (1 - rate)})
    indices = range(len(terms))
    factors = [*(f"variation * terms[{index}]" for index in indices), "covariation"]
    sums = cells.selectExpr(
        *(
            f"sum(terms[{row}] * {factor} / noise)"
            for row in indices
            for factor in factors
        )
    ).first()
    if sums[0] is None:
        return lit(None).cast("double"), lit(None).cast("double")
    normal_equations = np.array(sums).reshape(len(terms), -1)
    # Effects on a probability are below 1, so use a unit-variance prior. Unidentified terms get a large standard error.
    covariance = np.linalg.inv(normal_equations[:, :-1] + np.eye(len(terms)))

    def combine_terms(weights: np.ndarray) -> Column:
        return sum(term * weight for term, weight in zip(terms, weights.tolist()))

    variance = sum(
        combine_terms(direction) ** 2 for direction in np.linalg.cholesky(covariance).T
    )
    return combine_terms(covariance @ normal_equations[:, -1]), sqrt(variance)


def email_persuasion_uplift(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each customer's probability of ordering next month with the current email volume and with no email.

    ``uplift`` is the difference; it is null if the volume never varied or there is no comparison group.
    ``response`` is 'Persuadable' or 'Put off' if the uplift differs significantly from 0. Otherwise it is
    'Buys anyway' or 'Unlikely to buy', based on the probability without email. Orders dated after ``as_of``
    are excluded.
    """
    tables = clean_tables(spark, source)
    periods = materialize(_build_inactivity_periods(tables, as_of))
    last_month = lit(periods.agg(F.max("next_order")).first()[0]).cast("int")
    volume = log1p(countDistinct("campaign_id")).alias("volume")
    monthly_volume = tables.campaigns.groupBy(
        month_number("send_date").alias("month")
    ).agg(volume)
    rates = store(
        _purchase_rates(periods, last_month)
        .join(broadcast(monthly_volume), "month", "left")
        .fillna(0, "volume")
    )
    current_months = (
        rates.filter(_is_current(last_month)).select("month", "volume").distinct()
    )
    current_volume = current_months.agg(avg("volume")).first()[0] or 0.0
    cells = store(_compute_cell_statistics(rates, last_month))
    strata = broadcast(_stratum_rates(cells))
    slope, std_error = _fit_effect_surface(cells.join(strata, _STRATUM))

    uplift = col("uplift")
    margin = col("standard_error") * _CRITICAL_VALUE
    treatment_rate = _smoothed_cell_rate(
        "subscriber_orders", "subscribers", "subscriber_rate"
    )
    control_rate = _smoothed_cell_rate("other_orders", "others", "other_rate")
    baseline_rate = when(col("email_opt_in"), treatment_rate - uplift).otherwise(
        control_rate
    )
    response = (
        when(uplift > margin, "Persuadable")
        .when(uplift < -margin, "Put off")
        .when(uplift.isNull() | baseline_rate.isNull(), "Unknown")
        .when(baseline_rate > col("typical_rate"), "Buys anyway")
        .otherwise("Unlikely to buy")
    )
    customers = periods.filter(isnull("next_order")).withColumn(
        "months_quiet", last_month + 1 - col("start")
    )
    # Impute the longest observed inactivity for customers with neither a signup date nor an order.
    customers = _with_stratum(
        customers.fillna(
            cells.agg(F.max("months_quiet")).first()[0] or 1, "months_quiet"
        )
    )
    customers = customers.join(
        cells.select(*_CELL, *_COUNT_COLUMNS), _CELL, "left"
    ).join(strata, _STRATUM, "left")
    return customers.withColumns(
        {"uplift": slope * current_volume, "standard_error": std_error * current_volume}
    ).select(
        "customer_id",
        "email_opt_in",
        *_STRATUM,
        *alias_columns(
            probability_without_email=_clip_probability(baseline_rate),
            probability_with_email=_clip_probability(baseline_rate + uplift),
            uplift=uplift,
            standard_error="standard_error",
            response=response,
        ),
    )


def _clip_probability(value: Column) -> Column:
    return when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)
