"""Evaluate predictions on a holdout period."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from marketloom.functions.columns import alias_columns
from marketloom.operators.summaries import build_summary_rows
from marketloom.sources.stored import StoredTable
from marketloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

METRIC_COLUMNS = ("metric", "model", "baseline")


def area_under_roc(df: DataFrame, label_col: str, **scores: Column) -> DataFrame:
    """Return one row with each score's ROC AUC: the probability that a positive outranks a negative; ties count half.

    AUC is computed from a histogram per score, so scores must have bounded cardinality. Round them if necessary.
    """
    pairs = (
        struct(*alias_columns(name=lit(name), score=score.cast("double")))
        for name, score in scores.items()
    )
    histogram = (
        df.select(label_col, inline(array(*pairs)))
        .groupBy("name", "score")
        .agg(
            *alias_columns(
                hits=count_if(label_col).cast("double"),
                misses=count_if(~col(label_col)).cast("double"),
            )
        )
    )
    negatives_below = (
        F.sum("misses").over(Window.partitionBy("name").orderBy("score"))
        - col("misses") / 2
    )
    auc_by_score = (
        histogram.withColumn("wins", col("hits") * negatives_below)
        .groupBy("name")
        .agg(try_divide(F.sum("wins"), F.sum("hits") * F.sum("misses")).alias("area"))
    )
    return auc_by_score.agg(
        *(F.max(when(col("name") == name, col("area"))).alias(name) for name in scores)
    )


def revenue_errors(predictions: DataFrame, predicted: str) -> DataFrame:
    """Compute error metrics against ``actual_revenue`` for ``predicted`` and the ``last_year_revenue`` baseline."""
    actual = col("actual_revenue")
    estimates = (col(predicted), col("last_year_revenue"))
    return build_summary_rows(
        predictions,
        METRIC_COLUMNS,
        {
            "mean_absolute_error": [
                avg(F.abs(estimate - actual)) for estimate in estimates
            ],
            "total_error_pct": [
                100 * try_divide(F.sum(estimate - actual), F.sum(actual))
                for estimate in estimates
            ],
        },
    )


def store_with_metrics(
    predictions: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
    name: str,
) -> DataFrame:
    """Store predictions as ``name`` and their small metrics table as ``<name>_quality``, then log the metrics."""
    spark = predictions.sparkSession
    output_dir = resolve_output_folder(spark, output_dir)
    stored = StoredTable(spark, output_dir, name).replace(predictions).read()
    for row in (
        StoredTable(spark, output_dir, f"{name}_quality")
        .replace(compute_metrics(stored))
        .read()
        .collect()
    ):
        log.info(
            "%s, held out: %s is %s (baseline %s)",
            name,
            row.metric,
            row.model,
            row.baseline,
        )
    return stored
