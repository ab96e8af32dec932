"""A marketing mix model that decomposes daily revenue into baseline, seasonality and channel contributions.

Channel activity is transformed by geometric adstock (a daily *carry-over* factor) and a *saturation* curve: the
effect of adstocked activity a is proportional to a / (a + k). Spark builds one feature per candidate factor and k,
plus trend and seasonality controls, and computes their Gram matrix. Every combination of candidates can then be
fitted from that small matrix, whose size is independent of the data volume.

Trend and seasonality are always fitted, even on short histories, and take precedence: a channel is credited only
with revenue they cannot explain. A channel that is nearly collinear with them has a large standard error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from marketloom.cleaning import CleanTables, Source, clean_tables
from marketloom.functions.arithmetic import or_zero, total
from marketloom.functions.columns import alias_columns
from marketloom.functions.dates import day_range_window
from marketloom.operators.summaries import window_aggregate, share_pct, union_by_name
from marketloom.reports.matching import EMAIL, PAID_ADS, SOCIAL_ORGANIC
from marketloom.sources.workspace import materialize

# Activity column for each channel. Email and ads are measured in dollars; organic posts in impressions.
ACTIVITIES = {
    EMAIL: "email_spend",
    PAID_ADS: "ad_spend",
    SOCIAL_ORGANIC: "post_impressions",
}
BASELINE = "Baseline"
SEASON = "Season"
UNEXPLAINED = "Unexplained"

# Search grid for the carry-over (in percent) and k (as a multiple of the channel's mean daily activity).
CARRY_OVER_PERCENTS = (0, 30, 60, 80)
HALF_SATURATIONS = (0.5, 1.0, 2.0, 4.0)
CARRY_OVER_DAYS = 28

# A trading day has orders within this many days before and after it (inclusive), at least one on another day.
_MAX_TRADING_GAP_DAYS = 28
# Ridge penalties, in days. Main effects are barely penalized; their drift over time is regularized more strongly.
_FREE, _DRIFT = 1e-6, 0.1
# Noise floor, as a fraction of revenue magnitude.
_MIN_NOISE = 1e-3


@dataclass(frozen=True)
class ResponseCurve:
    """Candidate adstock and saturation parameters for a channel. The defaults are mid-range values."""

    channel: str
    carry_over_pct: int = 30
    half_saturation: float = 1.0

    def half_saturating_activity(self) -> Column:
        return col(f"{ACTIVITIES[self.channel]}_mean") * self.half_saturation

    def column(self) -> Column:
        adstock = col(f"{ACTIVITIES[self.channel]}_{self.carry_over_pct}")
        return or_zero(try_divide(adstock, adstock + self.half_saturating_activity()))


_CANDIDATE_CURVES = [
    ResponseCurve(*params)
    for params in product(ACTIVITIES, CARRY_OVER_PERCENTS, HALF_SATURATIONS)
]


def _build_daily_series(
    tables: CleanTables, sales_df: DataFrame, carry_over_days: int
) -> DataFrame:
    """Aggregate orders, revenue and activity to one row per day, zero-filling gaps for as long as effects last."""
    events_df = union_by_name(
        [
            sales_df.withColumn("orders", lit(1)),
            tables.campaigns.select(
                *alias_columns(day="send_date", email_spend="cost")
            ),
            tables.ads.select(*alias_columns(day="ad_date", ad_spend="spend")),
            tables.posts.select(
                *alias_columns(day="post_date", post_impressions="impressions")
            ),
        ]
    )
    metrics = ("orders", "revenue", *ACTIVITIES.values())
    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    fill_end = least(
        gap_end, date_add("day", max(carry_over_days, _MAX_TRADING_GAP_DAYS))
    )
    return (
        events_df.filter(isnotnull("day"))
        .groupBy("day")
        .agg(*(total(name).cast("double").alias(name) for name in metrics))
        .withColumn("until", fill_end)
        .select(posexplode(sequence("day", "until")).alias("idle", "day"), *metrics)
        .withColumns(
            {name: when(col("idle") == 0, col(name)).otherwise(0.0) for name in metrics}
        )
    )


def _with_predictors(days: DataFrame, carry_over_days: int) -> DataFrame:
    """Add adstocked and mean activity, a ``trading`` day flag, and a ``progress`` time index from -1 to 1.

    Non-trading days are excluded from the fit, so an outlier date neither adds years of zeros nor skews the trend.
    """
    day_window = Window.orderBy("day")
    is_trading = col("trading")
    activity = {name: greatest(name, lit(0.0)) for name in ACTIVITIES.values()}

    def apply_adstock(name: str, decay: float) -> Column:
        recent_activity = collect_list(activity[name]).over(
            day_window.rowsBetween(1 - carry_over_days, 0)
        )
        return aggregate(
            recent_activity, lit(0.0), lambda acc, x: acc * decay + x * (1 - decay)
        )

    window_bounds = ((-_MAX_TRADING_GAP_DAYS, 0), (0, _MAX_TRADING_GAP_DAYS))
    orders_before, orders_after = (
        F.sum("orders").over(day_range_window("day", *bounds))
        for bounds in window_bounds
    )
    adstock_grid = product(activity, CARRY_OVER_PERCENTS)
    elapsed_fraction = try_divide(
        count_if(is_trading).over(day_window), window_aggregate(count_if(is_trading))
    )
    return (
        days.withColumns(
            {
                f"{name}_{percent}": apply_adstock(name, percent / 100)
                for name, percent in adstock_grid
            }
        )
        .withColumn(
            "trading",
            (orders_before > 0)
            & (orders_after > 0)
            & (orders_before + orders_after > 2 * col("orders")),
        )
        .withColumns(
            {
                f"{name}_mean": window_aggregate(avg(when(is_trading, value)))
                for name, value in activity.items()
            }
        )
        .withColumn("progress", 2 * or_zero(elapsed_fraction) - 1)
    )


def _build_control_variables() -> list[tuple[str, Column, float]]:
    """Return (component, column, ridge penalty) for each trend and seasonality control.

    Seasonal effects cancel out over a week or a year.
    """
    progress = col("progress")
    controls = [
        (BASELINE, lit(1.0), 0.0),
        (BASELINE, progress, _FREE),
        (BASELINE, progress * progress, _DRIFT),
    ]
    for period_expr, levels in (
        ("weekday(day)", range(7)),
        ("month(day)", range(1, 13)),
    ):
        for level in levels:
            centered_dummy = expr(f"double({period_expr} = {level})") - 1 / len(levels)
            controls += [
                (SEASON, centered_dummy, _FREE),
                (SEASON, centered_dummy * progress, _DRIFT),
            ]
    return controls


def _compute_gram_matrix(days: DataFrame, columns: list[Column]) -> np.ndarray:
    exploded_df = days.select(array(*columns).alias("row")).select(
        "row", posexplode("row").alias("index", "value")
    )
    sums_df = exploded_df.groupBy("index").agg(
        *(expr(f"sum(value * row[{j}])") for j in range(len(columns)))
    )
    gram = np.zeros((len(columns), len(columns)))
    for index, *cross_products in sums_df.collect():
        gram[index] = cross_products
    return gram


class _LeastSquares:
    """Regress revenue on the controls and subsets of response curves, using a shared Gram matrix.

    The controls are partialled out once, reducing each fit to a system of at most three equations.
    """

    def __init__(
        self, days: DataFrame, controls: Sequence[Column], penalties: Sequence[float]
    ) -> None:
        gram = _compute_gram_matrix(
            days,
            [
                *controls,
                *(curve.column() for curve in _CANDIDATE_CURVES),
                col("revenue"),
            ],
        )
        n_controls = len(controls)
        self._projection = np.linalg.solve(
            gram[:n_controls, :n_controls] + np.diag(np.maximum(penalties, 1e-9)),
            gram[:n_controls],
        )
        self._rest = gram - gram[:, :n_controls] @ self._projection
        self._rest[-1, -1] += _MIN_NOISE**2 * gram[-1, -1] + np.finfo(float).tiny
        # Residual degrees of freedom: the first control is the intercept, so gram[0, 0] is the number of days,
        # and the trace is the effective number of controls.
        self._spare_days = max(gram[0, 0] - np.trace(self._projection), 0.0)
        self._index = {
            curve: index
            for index, curve in enumerate(_CANDIDATE_CURVES, start=n_controls)
            if self._rest[index, index] > 1e-12 * gram[index, index]
        }

    def best_effects(self) -> dict[ResponseCurve, float]:
        """Return the curves and coefficients of the most probable model under Zellner's g-prior.

        The model has at most one curve per channel, and all coefficients must be positive.
        """
        candidates = [
            [None, *(curve for curve in self._index if curve.channel == channel)]
            for channel in ACTIVITIES
        ]
        dof = self._spare_days
        curves_per_channel = len(_CANDIDATE_CURVES) / len(ACTIVITIES)
        best_log_odds, best_coefficients = 0.0, {}
        for combination in product(*candidates):
            curves = [curve for curve in combination if curve]
            coefficients, rss, _ = self._fit(curves)
            fit_score = (dof - len(curves)) * math.log1p(dof) - dof * math.log1p(
                dof * rss / self._rest[-1, -1]
            )
            log_odds = fit_score / 2 - len(curves) * math.log(curves_per_channel)
            if log_odds > best_log_odds and (coefficients > 0).all():
                best_log_odds = log_odds
                best_coefficients = dict(zip(curves, coefficients.tolist()))
        return best_coefficients

    def control_weights(self, coefficients: dict[ResponseCurve, float]) -> list[float]:
        adjustment = sum(
            self._projection[:, self._index[curve]] * coef
            for curve, coef in coefficients.items()
        )
        return (self._projection[:, -1] - adjustment).tolist()

    def standard_error(
        self, curve: ResponseCurve, fitted_curves: list[ResponseCurve]
    ) -> float | None:
        """Return the standard error of a curve's coefficient given ``fitted_curves``, or None if not estimable."""
        curves = [curve, *(other for other in fitted_curves if other != curve)]
        if curve not in self._index or self._spare_days <= len(curves):
            return None
        _, rss, gram_inverse = self._fit(curves)
        return math.sqrt(
            abs(gram_inverse[0, 0]) * rss / (self._spare_days - len(curves))
        )

    def _fit(self, curves: list[ResponseCurve]) -> tuple[np.ndarray, float, np.ndarray]:
        indices = [self._index[curve] for curve in curves]
        gram_inverse = np.linalg.pinv(
            self._rest[np.ix_(indices, indices)], hermitian=True
        )
        coefficients = gram_inverse @ self._rest[indices, -1]
        return (
            coefficients,
            max(self._rest[-1, -1] - coefficients @ self._rest[indices, -1], 0.0),
            gram_inverse,
        )


def _component_struct(
    component: str, contribution: Column, **overrides: Column
) -> Column:
    null_col = lit(None).cast("double")
    defaults = {
        "standard_error": null_col,
        "spend": lit(0.0),
        "carry_over": null_col,
        "half_saturation": null_col,
    }
    return struct(
        *alias_columns(
            component=lit(component),
            contribution=contribution,
            **(defaults | overrides),
        )
    )


def _decompose_daily_revenue(
    tables: CleanTables, sales_df: DataFrame, carry_over_days: int
) -> DataFrame:
    """Fit the model to ``sales_df`` (``day`` and ``revenue`` per order) and return one row per day and component."""
    days = materialize(
        _with_predictors(
            _build_daily_series(tables, sales_df, carry_over_days), carry_over_days
        )
    )
    components, controls, penalties = zip(*_build_control_variables())
    solver = _LeastSquares(days.filter("trading"), controls, penalties)
    coefficients = solver.best_effects()

    contributions = dict.fromkeys((BASELINE, SEASON, *ACTIVITIES), lit(0.0))
    for component, column, weight in zip(
        components, controls, solver.control_weights(coefficients)
    ):
        contributions[component] += column * weight
    contributions |= {
        curve.channel: curve.column() * coef for curve, coef in coefficients.items()
    }

    def mask_non_trading(value: Column) -> Column:
        return when(col("trading"), value).otherwise(0.0)

    def build_channel_struct(channel: str) -> Column:
        curve = next(
            (fitted for fitted in coefficients if fitted.channel == channel),
            ResponseCurve(channel),
        )
        fields = {
            "standard_error": mask_non_trading(curve.column())
            * solver.standard_error(curve, list(coefficients))
        }
        if channel != SOCIAL_ORGANIC:
            fields["spend"] = col(ACTIVITIES[channel])
        if curve in coefficients:
            fields["carry_over"] = lit(curve.carry_over_pct / 100)
            fields["half_saturation"] = curve.half_saturating_activity()
        return _component_struct(channel, col(channel), **fields)

    component_structs = array(
        *(
            _component_struct(component, col(component))
            for component in (BASELINE, SEASON)
        ),
        *map(build_channel_struct, ACTIVITIES),
        _component_struct(UNEXPLAINED, col("revenue") - sum(map(col, contributions))),
    )
    fitted_df = days.withColumns(
        {
            component: mask_non_trading(value)
            for component, value in contributions.items()
        }
    )
    return fitted_df.select("day", inline(component_structs))


def _summarize_component_returns(decomposition_df: DataFrame) -> DataFrame:
    # A channel's daily errors come from one coefficient and are perfectly correlated, so standard errors add linearly.
    contribution, standard_error, spend = map(
        F.sum, ("contribution", "standard_error", "spend")
    )
    metrics = alias_columns(
        contribution=contribution,
        standard_error=standard_error,
        spend=spend,
        season_adjusted_roas=try_divide(contribution, spend),
        roas_standard_error=try_divide(standard_error, spend),
        carry_over=F.max("carry_over"),
        half_saturation=F.max("half_saturation"),
    )
    summary_df = (
        decomposition_df.groupBy("component")
        .agg(*metrics)
        .withColumn("pct_of_revenue", share_pct("contribution"))
    )
    return summary_df.orderBy(desc("contribution"), "component")


def marketing_mix_model(
    spark: SparkSession, source: Source, carry_over_days: int = CARRY_OVER_DAYS
) -> DataFrame:
    """Decompose daily revenue additively into Baseline, Season, the three channels and an Unexplained residual.

    Every day with spend or revenue is included. Channel rows also contain the day's ``spend`` and the fitted
    ``carry_over`` and ``half_saturation`` (in activity per day); adstock is truncated at ``carry_over_days``.
    A channel whose effect is indistinguishable from noise or seasonality contributes 0; its ``standard_error`` then
    shows how large an effect could have gone undetected, or is null if it cannot be estimated. No revenue is
    attributed to spend far from any order date.
    """
    tables = clean_tables(spark, source)
    sales_df = tables.orders.select(
        *alias_columns(day="transaction_date", revenue="net_revenue")
    )
    return _decompose_daily_revenue(tables, sales_df, carry_over_days)


def marketing_mix_returns(
    spark: SparkSession, source: Source, carry_over_days: int = CARRY_OVER_DAYS
) -> DataFrame:
    """Return revenue per model component and season-adjusted ROAS per paid channel over the whole period."""
    return _summarize_component_returns(
        marketing_mix_model(spark, source, carry_over_days)
    )


def store_sales_returns(
    spark: SparkSession, data_dir: str, carry_over_days: int = CARRY_OVER_DAYS
) -> DataFrame:
    """Estimate each channel's incremental revenue in physical stores, whose receipts have no attribution source.

    The mix model is fitted to the deduplicated receipts in ``store_orders``; the output schema matches
    ``marketing_mix_returns``.
    """
    reader = spark.read.schema("receipt_id bigint, sale_date date, net_cents bigint")
    receipts_df = reader.parquet(f"{data_dir}/store_orders.parquet").distinct()
    sales_df = receipts_df.select(
        *alias_columns(
            day="sale_date", revenue=col("net_cents").cast("decimal(19,0)") / 100
        )
    )
    return _summarize_component_returns(
        _decompose_daily_revenue(
            clean_tables(spark, data_dir), sales_df, carry_over_days
        )
    )
