"""Predict customer churn, defined as placing no order within 90 days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, var_pop

from marketloom.cleaning import CleanTables, Source, clean_tables
from marketloom.functions.columns import alias_columns
from marketloom.models.evaluation import (
    METRIC_COLUMNS,
    area_under_roc,
    store_with_metrics,
)
from marketloom.models.regression import fit_probability_model
from marketloom.models.snapshots import OrderHistories, behavioural_features
from marketloom.operators.summaries import (
    build_summary_rows,
    create_dataframe,
    union_by_name,
)
from marketloom.reports.buyers import CHURN_DAYS
from marketloom.sources.workspace import materialize

DEFAULT_CUTOFF = date(2024, 10, 2)


def _compute_churn_scores(tables: CleanTables, cutoff: date) -> tuple[DataFrame, bool]:
    """Return the churn scores and whether a model could be fitted."""
    histories = OrderHistories(tables)
    horizon = timedelta(days=CHURN_DAYS)
    churned = col("later_days") == 0
    model_probability = fit_probability_model(
        materialize(histories.snapshot(cutoff - horizon, cutoff)),
        behavioural_features(),
        churned,
    )
    fallback_probability = exp(
        -CHURN_DAYS * col("active_days") / (col("history_days") + CHURN_DAYS)
    )
    score_columns = alias_columns(
        churned=churned,
        churn_probability=(
            fallback_probability if model_probability is None else model_probability
        ),
    )
    scores = histories.snapshot(cutoff, cutoff + horizon).select(
        "customer_id", "recency_days", *score_columns
    )
    return scores, model_probability is not None


def churn_scores(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each buyer's probability of not ordering in the 90 days after ``cutoff``, with the observed label.

    A logistic regression is trained on the 90 days ending at the cutoff, so later data cannot leak into the scores.
    If that period does not contain both classes, orders are modelled as a Poisson process at each buyer's past rate.
    """
    return _compute_churn_scores(clean_tables(spark, source), cutoff)[0]


def evaluate_churn_scores(scores: DataFrame) -> DataFrame:
    """Compare ROC AUC against a recency baseline, and mean squared error against a constant baseline."""
    label = col("churned").cast("double")
    mse_columns = (avg(F.pow(col("churn_probability") - label, 2)), var_pop(label))
    auc_df = area_under_roc(
        scores,
        "churned",
        model=F.round("churn_probability", 5),
        baseline=col("recency_days"),
    )
    return union_by_name(
        [
            build_summary_rows(
                auc_df, METRIC_COLUMNS, {"area_under_roc": ("model", "baseline")}
            ),
            build_summary_rows(
                scores, METRIC_COLUMNS, {"mean_squared_error": mse_columns}
            ),
        ]
    )


def churn_prediction(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Store and return the churn scores. Holdout metrics are logged and written to ``churn_prediction_quality``.

    That table includes a ``not_fitted`` row if the training period did not contain both classes.
    """
    scores, is_fitted = _compute_churn_scores(clean_tables(spark, source), cutoff)
    warning_df = create_dataframe(
        spark, [] if is_fitted else [("not_fitted", 1.0)], "metric string, model double"
    )

    def compute_metrics(stored_scores: DataFrame) -> DataFrame:
        return union_by_name([evaluate_churn_scores(stored_scores), warning_df])

    return store_with_metrics(scores, compute_metrics, output_dir, "churn_prediction")
