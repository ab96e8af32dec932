"""Fit spend-to-revenue response curves per ad platform and optimize the allocation of a reduced budget."""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    when,
)

from marketloom.cleaning import Source, clean_tables
from marketloom.functions.arithmetic import mean
from marketloom.functions.columns import alias_columns
from marketloom.reports.ads import platform_days
from marketloom.sources.workspace import materialize

MIN_DAYS = 10

# Each grid search pass evaluates this many marginal returns at once and narrows the range by the same factor.
_GRID_SIZE = 1000
_SEARCH_PASSES = 2


def _fit_response_curves(spark: SparkSession, source: Source) -> DataFrame:
    x, y = log("spend"), log("revenue")
    return (
        platform_days(clean_tables(spark, source).ads)
        .filter("platform IS NOT NULL AND spend > 0 AND revenue > 0")
        .groupBy("platform")
        .agg(
            *alias_columns(
                days=count("*"),
                avg_daily_spend=mean("spend"),
                intercept=regr_intercept(y, x),
                elasticity=regr_slope(y, x),
                r_squared=when(F.min("revenue") < F.max("revenue"), regr_r2(y, x)),
                spend_varies=F.min("spend") < F.max("spend"),
            )
        )
        .filter(col("spend_varies") & (col("days") >= MIN_DAYS))
        .drop("spend_varies")
    )


def ad_response_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Fit ln(revenue) = intercept + elasticity * ln(spend) to each platform's daily totals.

    An elasticity below 1 indicates diminishing returns.
    """
    return _fit_response_curves(spark, source).orderBy("platform")


def _revenue_at(spend: Column) -> Column:
    return exp("intercept") * F.pow(spend, "elasticity")


def _log_marginal_at(spend: Column) -> Column:
    return log("elasticity") + col("intercept") + (col("elasticity") - 1) * log(spend)


def _spend_at_marginal_return(log_marginal: Column) -> Column:
    """Return the spend at which a platform reaches the given log marginal return, capped at its current spend."""
    current_spend = col("avg_daily_spend")
    log_marginal_gap = greatest(
        log_marginal - _log_marginal_at(current_spend), lit(0.0)
    )
    # A nearly linear curve would otherwise underflow to 0, where its marginal return is undefined.
    return greatest(
        current_spend * exp(log_marginal_gap / (col("elasticity") - 1)),
        lit(sys.float_info.min),
    )


def _solve_common_log_marginal(curves: DataFrame, cut: float) -> float:
    """Find the log marginal return at which total spend across platforms equals the budget."""
    # The solution is bounded by the minimum and maximum marginal returns under a uniform percentage cut.
    uniform_cut_spend = col("avg_daily_spend") * (1 - cut)
    low, high, budget = curves.agg(
        F.min(_log_marginal_at(uniform_cut_spend)),
        F.max(_log_marginal_at(uniform_cut_spend)),
        F.sum(uniform_cut_spend),
    ).first()
    if low == high:
        return low or 0.0
    for _ in range(_SEARCH_PASSES):
        candidate = low + col("step") * ((high - low) / _GRID_SIZE)
        grid = curves.withColumn("step", explode(sequence(lit(0), lit(_GRID_SIZE))))
        totals = (
            grid.groupBy("step")
            .agg(F.max(candidate), F.sum(_spend_at_marginal_return(candidate)))
            .collect()
        )
        _, candidates, spends = np.array(sorted(totals)).T
        upper_index = np.clip(np.searchsorted(-spends, -budget), 1, _GRID_SIZE)
        low, high = candidates[upper_index - 1 : upper_index + 1].tolist()
    return float(np.interp(-budget, -spends, candidates))


def budget_cut_plan(spark: SparkSession, source: Source, cut: float = 0.2) -> DataFrame:
    """Allocate a daily ad budget reduced by the fraction ``cut``, minimizing the predicted revenue loss.

    Only platforms with diminishing returns are included. The loss is minimized when the marginal return is equal
    across all platforms whose spend is reduced.
    """
    if not 0 <= cut < 1:
        raise ValueError(f"cut must be at least 0 and below 1, not {cut}")
    curves = materialize(
        _fit_response_curves(spark, source).filter("elasticity > 0 AND elasticity < 1")
    )
    common_log_marginal = lit(_solve_common_log_marginal(curves, cut))
    current_spend = col("avg_daily_spend")
    planned_spend = _spend_at_marginal_return(common_log_marginal)
    return curves.select(
        "platform",
        *alias_columns(
            current_daily_spend=current_spend,
            planned_daily_spend=planned_spend,
            current_predicted_revenue=_revenue_at(current_spend),
            planned_predicted_revenue=_revenue_at(planned_spend),
            marginal_return=exp(
                greatest(common_log_marginal, _log_marginal_at(current_spend))
            ),
        ),
    ).orderBy("platform")
