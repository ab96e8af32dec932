"""Forecast twelve months of revenue per channel from trend and seasonality.

Total revenue is modelled as a trend times a seasonal index for each calendar month. Each channel's share of that
total is then fitted the same way, using window functions over its months. Trend and seasonality are shrunk according
to the noise in each series, so a large channel keeps its own pattern and a small one follows the total.

The fits use the full history, with a Cauchy loss to downweight outliers such as bulk orders.
A level shift, such as a launch or a channel closure, is removed first so it is not mistaken for trend or seasonality.
The trend is extrapolated by an ensemble of linear fits with different decay half-lives, each weighted by its
backtest accuracy on the latest months. Months are indexed in *steps* from the cutoff month, which is step 0.

A *series* has one row per ``channel`` and ``step``, covering its history and the forecast horizon. Its ``value``, null
over the horizon, is fitted as a multiple of its ``size``.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    avg,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    median,
    percentile,
    pmod,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from marketloom.cleaning import Source, clean_tables
from marketloom.functions.arithmetic import to_dollars, or_zero, total
from marketloom.functions.columns import alias_columns
from marketloom.functions.dates import month_label, month_number
from marketloom.models.evaluation import revenue_errors, store_with_metrics
from marketloom.operators.summaries import window_aggregate
from marketloom.sources.workspace import materialize

DEFAULT_CUTOFF = date(2023, 12, 31)

# Half-lives of the recency weights, in months: one for seasonality and several candidates for the trend.
SEASON_HALF_LIFE = 36
TREND_HALF_LIVES = (3, 8, 24)

_MONTHS_PER_YEAR = 12
# A month with a residual of this many standard deviations gets half weight.
_HALF_WEIGHT_DEVIATIONS = 4
_FIT_ITERATIONS = 10
# Converts the median absolute difference of two normally distributed values to their standard deviation.
_DIFFERENCE_TO_STDDEV_FACTOR = 1.05
# A level shift must span this many months and reduce a smooth fit's error by this multiple of the monthly noise.
_JUMP_MONTHS, _JUMP_EVIDENCE = 3, 6


def _channel_time_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy("channel", *extra_keys).orderBy("step")


def _clip_lower(value: Column, floor: float = 0.0) -> Column:
    """Return ``value``, or ``floor`` if the value is lower or null."""
    return greatest(value, lit(floor))


def _calendar_mean(value: Column) -> Column:
    """Average a per-calendar-month value over the forecast horizon, which contains each month exactly once."""
    return window_aggregate(avg(when(F.col("step") > 0, value)), "channel")


def _recency_weight(is_observed: Column, half_life: Column | int, *keys: str) -> Column:
    age = window_aggregate(F.max(when(is_observed, F.col("step"))), *keys) - F.col(
        "step"
    )
    return when(is_observed, F.pow(0.5, least(age / half_life, lit(200))))


def _fit_series(series: DataFrame) -> DataFrame:
    """Fit the multipliers of ``size`` per channel and step: ``jump`` (level shift) and ``fit`` (trend and season)."""
    fitted = materialize(
        _fit_trend_and_season(materialize(_with_level_shift(materialize(series))))
    )
    fit = when(F.col("step") > 0, F.col("trend")).otherwise(F.col("level")) * F.col(
        "index"
    )
    df = fitted.join(_forecast_trend(fitted), ["channel", "step"], "left")
    return df.select("channel", "step", "size", "jump", fit.alias("fit"))


def _fit_pooled_patterns(spark: SparkSession, totals: DataFrame) -> DataFrame:
    """Fit the all-channel total and return it both with its level shift and, for unaffected channels, without it."""

    def clip_positive(pattern: Column) -> Column:
        is_past = F.col("step") <= 0
        return greatest(
            pattern,
            when(
                is_past,
                1e-3 * window_aggregate(F.max(when(is_past, pattern)), "channel")
                + 1e-9,
            ),
        )

    horizon = spark.range(1, _MONTHS_PER_YEAR + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("step")
    )
    series = totals.unionByName(horizon, allowMissingColumns=True)
    fitted = _fit_series(series.withColumns({"channel": lit("all"), "size": lit(1.0)}))
    patterns = alias_columns(
        with_jump=clip_positive(F.col("fit") * F.col("jump")),
        without_jump=clip_positive(F.col("fit")),
    )
    return fitted.select(
        "step", window_aggregate(F.min("step"), "channel").alias("earliest"), *patterns
    )


def _forecast_from_best_pattern(series: DataFrame) -> DataFrame:
    """Forecast each channel as a share of the pooled pattern for which its share has been most stable."""
    patterns = ("with_jump", "without_jump")
    changes = {
        f"change_{pattern}": _year_over_year_change(pattern) for pattern in patterns
    }
    deviations = {
        name: F.abs(F.col(name) - window_aggregate(median(name), "channel"))
        for name in changes
    }
    error_with_shift, error_without_shift = (
        window_aggregate(F.sum(name), "channel") for name in changes
    )
    size = (
        when(error_without_shift < error_with_shift, F.col(patterns[1]))
        .otherwise(F.col(patterns[0]))
        .alias("size")
    )
    fitted = _fit_series(
        series.withColumns(changes)
        .withColumns(deviations)
        .select("channel", "step", "value", size)
    )
    forecast = F.col("fit") * F.col("jump") * F.col("size")
    return fitted.filter("step > 0").select(
        "channel", "step", forecast.alias("forecast_revenue")
    )


def _year_over_year_change(size_col: str) -> Column:
    """Return the symmetric year-over-year change in value / size, from -1 (fell to zero) to 1 (rose from zero)."""
    current = when(F.col("step") <= 0, _clip_lower(try_divide("value", size_col)))
    previous = F.max(current).over(
        _channel_time_window().rangeBetween(-_MONTHS_PER_YEAR, -_MONTHS_PER_YEAR)
    )
    return try_divide(current - previous, current + previous)


def _with_level_shift(series: DataFrame) -> DataFrame:
    """Add ``jump``: the level before or after the best-fitting shift, scaled so the higher is 1; all 1 if no shift.

    Regardless of seasonality, a level shift affects the year-over-year changes for exactly twelve months.
    """
    step, change, start, shift_change, base_change = map(
        F.col, ("step", "change", "start", "during", "usual")
    )

    def residual(y: Column, x: Column) -> Column:
        return (
            y
            - window_aggregate(regr_intercept(y, x), "channel")
            - x * window_aggregate(regr_slope(y, x), "channel")
        )

    changes = series.select(
        "channel", "step", _year_over_year_change("size").alias("change")
    ).dropna()
    residuals = alias_columns(
        off_flat=change - window_aggregate(median(change), "channel"),
        off_line=residual(change, step),
        bend=residual(step**2, step),
        move=F.abs(change - lag(change).over(_channel_time_window())),
    )
    smooth_fits = changes.select("*", *residuals).withColumn(
        "off_curve", residual(F.col("off_line"), F.col("bend"))
    )
    min_error = least(F.sum(F.abs("off_flat")), F.sum(F.abs("off_curve")))
    thresholds = smooth_fits.groupBy("channel").agg(
        (min_error - _JUMP_EVIDENCE * _clip_lower(median("move"), 0.005)).alias("bar")
    )

    starts = series.select(
        "channel",
        step.alias("start"),
        lag(step).over(_channel_time_window()).alias("before"),
    )
    candidates = changes.join(
        starts.filter((start <= 0) & isnotnull("before")), "channel"
    )
    is_shifted = (step >= start) & (step < start + _MONTHS_PER_YEAR)
    median_change = F.col("typical")
    candidates = candidates.withColumn(
        "typical",
        median(change).over(Window.partitionBy("channel", "start", is_shifted)),
    )
    aggregations = alias_columns(
        during=F.max(when(is_shifted, median_change)),
        usual=F.max(when(~is_shifted, median_change)),
        months=least(count_if(is_shifted), count_if(~is_shifted)),
        # Round so that equally good candidates tie regardless of floating-point summation order.
        misfit=F.round(F.sum(F.abs(change - median_change)), 10),
    )
    candidates = (
        candidates.groupBy("channel", "start")
        .agg(*aggregations)
        .join(thresholds, "channel")
    )
    significant = candidates.filter(
        (F.col("months") >= _JUMP_MONTHS)
        & (F.col("misfit") < F.col("bar"))
        & (F.abs(base_change) < 1)
    )
    best = significant.groupBy("channel").agg(
        F.min(struct("misfit", "start", "during", "usual")).alias("best")
    )
    level = when(step < start, (1 - shift_change) * (1 + base_change)).otherwise(
        (1 + shift_change) * (1 - base_change)
    )
    shift_factor = _clip_lower(
        coalesce(level / window_aggregate(F.max(level), "channel"), lit(1.0)), 1e-6
    )
    return series.join(best.select("channel", "best.*"), "channel", "left").select(
        *series.columns, shift_factor.alias("jump")
    )


def _fit_trend_and_season(series: DataFrame) -> DataFrame:
    """Fit the value as ``base`` (size and level shift) times ``level`` times ``index``, with a ``weight`` per month."""
    value, base, level, index, month_median = map(
        F.col, ("value", "base", "level", "index", "usual")
    )
    df = series.repartition("channel").withColumns(
        {
            "month": pmod("step", lit(_MONTHS_PER_YEAR)),
            "base": F.col("size") * F.col("jump"),
            "place": row_number().over(_channel_time_window()),
            "recency": _recency_weight(F.col("step") <= 0, SEASON_HALF_LIFE, "channel"),
        }
    )

    # Initialise with medians, which are robust to outliers: per calendar month, then over a centred one-year window.
    ratio = try_divide(value, base)
    medians = (
        window_aggregate(median(ratio), *keys)
        for keys in (["channel", "month"], ["channel"])
    )
    df = df.withColumn("usual", _clip_lower(coalesce(*medians)))
    df = df.withColumn(
        "index",
        coalesce(try_divide(month_median, _calendar_mean(month_median)), lit(1.0)),
    )
    year_window = _channel_time_window().rowsBetween(
        -_MONTHS_PER_YEAR // 2, _MONTHS_PER_YEAR // 2
    )
    df = df.withColumn(
        "level",
        or_zero(percentile(when(index > 0.1, ratio / index), 0.5).over(year_window)),
    )
    residuals = value - base * level * index
    df = _with_noise_stddev(df, residuals)

    # As with order counts, variance grows with a month's expected volume.
    precision = 1 / _clip_lower(index, 1.0) / F.col("noise") ** 2
    weights = {
        "weight": precision
        / (1 + precision * (residuals / _HALF_WEIGHT_DEVIATIONS) ** 2)
    }
    for columns in [weights, *_local_level(), *_seasonal_index()] * _FIT_ITERATIONS:
        df = df.withColumns(columns)
    return df.select(*series.columns, "place", "base", "level", "index", "weight")


def _with_noise_stddev(df: DataFrame, residuals: Column) -> DataFrame:
    """Add ``noise``: the monthly standard deviation, estimated from year-over-year differences in the residuals."""
    has_sales = F.col("value") != 0
    diff_inputs = {"error_change": residuals, "sold_change": has_sales.cast("double")}
    df = df.withColumns(
        {
            name: F.abs(col - lag(col).over(_channel_time_window("month")))
            for name, col in diff_inputs.items()
        }
    )
    scale = coalesce(
        window_aggregate(median(when(has_sales, F.abs("value"))), "channel"), lit(1.0)
    )
    robust_stddev = _DIFFERENCE_TO_STDDEV_FACTOR * window_aggregate(
        median("error_change"), "channel"
    )
    # The median underestimates noise in a mostly zero series, so account for intermittent sales separately.
    intermittent_stddev = scale * sqrt(
        window_aggregate(avg("sold_change"), "channel") / 2
    )
    noise = when(robust_stddev.isNull(), scale).otherwise(
        greatest(robust_stddev, intermittent_stddev, 0.005 * scale)
    )
    return df.withColumn("noise", noise)


def _local_level() -> list[dict[str, Column]]:
    """Return the ordered column updates that estimate each month's ``level`` by local linear regression."""
    scale = F.col("base") * F.col("index")
    weight = or_zero("weight")
    terms = struct(
        "place",
        *alias_columns(
            mass=weight * scale**2, height=weight * scale * or_zero("value")
        ),
    )

    def kernel_sum(term: str, power: int) -> Column:
        def accumulate(acc: Column, neighbour: Column) -> Column:
            offset = neighbour["place"] - F.col("place")
            return (
                acc
                + neighbour[term]
                * (1 - F.abs(offset) / (_MONTHS_PER_YEAR + 1))
                * offset**power
            )

        return aggregate("near", lit(0.0), accumulate)

    sum_w, sum_wx, sum_wxx, sum_wy, sum_wxy = (F.col("sums")[i] for i in range(5))
    correction = sum_wx / (sum_wxx + 0.1 * sum_w + 1e-300)
    return [
        {
            "near": collect_list(terms).over(
                _channel_time_window().rowsBetween(-_MONTHS_PER_YEAR, _MONTHS_PER_YEAR)
            )
        },
        {
            "sums": array(
                *(kernel_sum("mass", power) for power in range(3)),
                kernel_sum("height", 0),
                kernel_sum("height", 1),
            )
        },
        {
            "level": _clip_lower(
                (sum_wy - correction * sum_wxy) / (sum_w - correction * sum_wx + 1e-300)
            )
        },
    ]


def _seasonal_index() -> list[dict[str, Column]]:
    """Return the ordered updates for ``index``: a calendar month's ratio to the level, shrunk towards 1 when noisy."""
    precision = F.col("evidence")
    index = F.col("index")
    level = F.col("base") * F.col("level")
    weight = F.col("weight") * F.col("recency")

    def sum_by_month(terms: Column) -> Column:
        return or_zero(
            window_aggregate(F.sum(weight * level * terms), "channel", "month")
        )

    effect = F.col("surplus") / precision
    variance = F.col("variance")
    prior_variance = _clip_lower(
        (_calendar_mean(precision * effect**2) - 1) / _calendar_mean(precision)
    )
    return [
        {
            "evidence": sum_by_month(level) + 1e-12,
            "surplus": sum_by_month(F.col("value") - level),
        },
        # A month far outside the prior, such as an isolated peak, uses its own variance and is shrunk less.
        {"variance": greatest(prior_variance, effect**2 - 9 / precision)},
        {
            "index": _clip_lower(
                1 + effect * variance * precision / (variance * precision + 1), 1e-6
            )
        },
        {"index": index / _calendar_mean(index)},
    ]


def _forecast_trend(fitted: DataFrame) -> DataFrame:
    """Forecast next year's ``trend``. Each linear fit is backtested on the last ``hidden`` months, up to six."""
    step, value, weight, half_life, centre = map(
        F.col, ("step", "value", "weight", "half_life", "centre")
    )
    scale = F.col("base") * F.col("index")
    backtest_keys = ("channel", "half_life", "hidden")
    df = fitted.withColumn("months", window_aggregate(count(value), "channel"))
    holdout_sizes = sequence(
        lit(0), least(greatest(F.col("months") - 1, lit(0)), lit(_MONTHS_PER_YEAR // 2))
    )
    df = df.select(
        "*",
        *alias_columns(
            hidden=explode(holdout_sizes),
            half_life=explode(lit(list(TREND_HALF_LIVES))),
        ),
    )
    is_training = F.col("place") <= F.col("months") - F.col("hidden")
    df = df.withColumn(
        "forgetting", weight * _recency_weight(is_training, half_life, *backtest_keys)
    )

    def window_sum(terms: Column) -> Column:
        return window_aggregate(F.sum(terms), *backtest_keys)

    precision = F.col("forgetting") * scale**2 + 1e-300
    weighted_value = F.col("forgetting") * scale * value
    df = df.withColumns(
        {
            "mass": window_sum(precision),
            "centre": window_sum(precision * step) / window_sum(precision),
        }
    )
    sum_wxx = window_sum(precision * (step - centre) ** 2)
    sum_wxy = window_sum(weighted_value * (step - centre))
    sum_w = F.col("mass")
    df = df.withColumns(
        {
            "leverage": sum_wxx,
            "tilt": sum_wxy,
            "height": window_sum(weighted_value) / sum_w,
        }
    )
    sum_wxx, sum_wxy, linear_fit = map(F.col, ("leverage", "tilt", "line"))
    # Shrink the least-squares slope by the fraction of its square that is attributable to noise.
    slope = when(
        (sum_wxy**2 > sum_wxx) & (sum_wxx > 1e-9 * sum_w),
        sum_wxy / sum_wxx - 1 / sum_wxy,
    ).otherwise(0.0)
    df = df.withColumn("line", F.col("height") + slope * (step - centre))

    holdout_error = when(~is_training, sqrt(weight) * F.abs(value - scale * linear_fit))
    df = df.withColumn(
        "trust",
        half_life
        / (
            or_zero(window_aggregate(F.sum(holdout_error), "channel", "half_life"))
            + 1e-9
        )
        ** 4,
    )
    trend = _clip_lower(F.sum(F.col("trust") * linear_fit) / F.sum("trust"))
    return (
        df.filter("hidden = 0 AND step > 0")
        .groupBy("channel", "step")
        .agg(trend.alias("trend"))
    )


def channel_forecast(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast, actual and prior-year revenue for the next twelve months per channel known at ``cutoff``."""
    step = month_number("transaction_date") - month_number(lit(cutoff))
    # The cutoff month may be incomplete, so scale it up to a full month.
    month_scale = when(
        F.col("step") == 0, monthrange(cutoff.year, cutoff.month)[1] / cutoff.day
    ).otherwise(1.0)
    observed_revenue = F.sum(
        when(F.col("transaction_date") <= cutoff, or_zero("net_revenue"))
    )
    monthly = clean_tables(spark, source).dated_orders.groupBy(
        *alias_columns(channel="referral_source", step=step)
    )
    monthly = materialize(
        monthly.agg(
            *alias_columns(
                actual=to_dollars(total("net_revenue")), known=observed_revenue
            )
        )
    )

    # Exclude months with no orders from the history, such as the gap after an outlier date.
    totals = (
        monthly.groupBy("step")
        .agg(*alias_columns(value=to_dollars(F.sum("known")) * month_scale))
        .dropna()
    )
    patterns = materialize(
        _fit_pooled_patterns(spark, totals).agg(collect_list(struct("*")))
    )

    channels = (
        monthly.filter(isnotnull("known"))
        .groupBy("channel")
        .agg(F.min("step").alias("first"))
    )
    series = channels.withColumn("patterns", patterns.scalar()).select(
        "channel", "first", inline("patterns")
    )
    # Drop the first month of a late-starting channel to avoid selection bias: it has an order by definition.
    series = series.filter("step > first OR first = earliest").join(
        monthly, ["channel", "step"], "left"
    )
    forecasts = _forecast_from_best_pattern(
        series.withColumn(
            "value",
            when(F.col("step") <= 0, or_zero(to_dollars("known")) * month_scale),
        )
    )

    revenue_cols = ["last_year_revenue", "actual_revenue", "forecast_revenue"]
    for name, offset in zip(revenue_cols, (_MONTHS_PER_YEAR, 0)):
        actuals = monthly.select(
            "channel",
            (F.col("step") + offset).alias("step"),
            F.col("actual").alias(name),
        )
        forecasts = forecasts.join(actuals, ["channel", "step"], "left").fillna(
            {name: 0.0}
        )
    month = month_label(add_months(lit(cutoff), "step")).alias("month")
    return (
        materialize(forecasts)
        .select("channel", month, *revenue_cols)
        .orderBy("channel", "month")
    )


def revenue_forecast(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Store and return the forecast per channel and month; write errors to the log and a ``_quality`` table."""
    compute_metrics = partial(revenue_errors, predicted="forecast_revenue")
    return store_with_metrics(
        channel_forecast(spark, source, cutoff),
        compute_metrics,
        output_dir,
        "revenue_forecast",
    )
