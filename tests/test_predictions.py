"""Test customer scores and forecasts for holdout accuracy and data leakage from after the cutoff."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from marketloom import CleanTables, StoredTable
from marketloom.models import churn, customer_value, forecast
from marketloom.models.clusters import customer_value_clusters
from tests.compare import collect_by_key, collect_rows
from tests.tables import order


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_quality_metrics(spark, output_dir, job_name):
    return {
        metric: values
        for metric, *values in collect_rows(
            StoredTable(spark, output_dir, f"{job_name}_quality").read()
        )
    }


def test_churn_scores_outperform_recency_and_base_rate_baselines(
    spark, sample_dir, output_dir
):
    scores_pdf = churn.churn_prediction(spark, sample_dir, output_dir).toPandas()
    aucs = [
        area_under_roc(scores_pdf[column], scores_pdf.churned)
        for column in ("churn_probability", "recency_days")
    ]
    errors = [
        ((prediction - scores_pdf.churned) ** 2).mean()
        for prediction in (scores_pdf.churn_probability, scores_pdf.churned.mean())
    ]
    assert aucs[0] > aucs[1] and errors[0] < errors[1]
    metrics = read_quality_metrics(spark, output_dir, "churn_prediction")
    assert metrics == {
        "area_under_roc": pytest.approx(aucs, abs=1e-4),
        "mean_squared_error": pytest.approx(errors),
    }


@pytest.mark.parametrize(
    "job, column",
    [
        (customer_value.customer_value_prediction, "predicted_revenue"),
        (forecast.revenue_forecast, "forecast_revenue"),
    ],
)
def test_revenue_predictions_outperform_prior_year_baseline(
    spark, sample_dir, output_dir, job, column
):
    predictions_pdf = job(spark, sample_dir, output_dir).toPandas()
    errors = [
        (predictions_pdf[prediction_col] - predictions_pdf.actual_revenue).abs().mean()
        for prediction_col in (column, "last_year_revenue")
    ]
    assert errors[0] < 0.9 * errors[1]
    assert predictions_pdf[column].sum() == pytest.approx(
        predictions_pdf.actual_revenue.sum(), rel=0.15
    )
    assert read_quality_metrics(spark, output_dir, job.__name__)[
        "mean_absolute_error"
    ] == pytest.approx(errors)


@pytest.mark.parametrize(
    "scores, key, column",
    [
        (churn.churn_scores, ["customer_id"], "churn_probability"),
        (customer_value.value_scores, ["customer_id"], "predicted_revenue"),
        (forecast.channel_forecast, ["channel", "month"], "forecast_revenue"),
    ],
)
class TestEveryPrediction:
    def test_does_not_leak_future_data(self, spark, small_dir, scores, key, column):
        cutoff = date(2023, 11, 15)
        full_tables, cutoff_tables = (
            CleanTables.from_staging(spark, small_dir) for _ in range(2)
        )
        cutoff_tables.orders = full_tables.orders.where(
            col("transaction_date") <= cutoff
        )
        cutoff_tables.customers = full_tables.customers.drop(
            "customer_segment", "lifetime_orders"
        )
        full_predictions, cutoff_predictions = (
            {
                row[:-1]: row[-1]
                for row in collect_rows(scores(spark, tables, cutoff), *key, column)
            }
            for tables in (full_tables, cutoff_tables)
        )
        assert len(set(full_predictions.values())) > 100
        assert full_predictions == pytest.approx(cutoff_predictions, rel=1e-9)

    @pytest.mark.parametrize(
        "cutoff", [date(2000, 1, 1), date(2023, 2, 1), date(2024, 2, 29)]
    )
    def test_is_finite_on_dirty_data_and_short_histories(
        self, spark, messy_dir, scores, key, column, cutoff
    ):
        rows = collect_rows(scores(spark, messy_dir, cutoff), *key, column)
        assert bool(rows) == (cutoff.year > 2000)
        assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in rows)


def test_label_window_boundaries(spark, staged):
    rows = [
        order("1", "on day 90", "2024-10-02"),
        order("2", "on day 90", "2024-12-31"),
    ]
    rows += [
        order("3", "on day 91", "2024-10-01"),
        order("4", "on day 91", "2025-01-01"),
    ]
    rows += [order("5", "too new", "2024-10-03")]
    boundary_days = [
        "2022-12-31",
        "2023-01-01",
        "2023-12-31",
        "2024-01-01",
        "2024-12-31",
        "2025-01-01",
        None,
    ]
    revenue_by_day = {day: 2**i for i, day in enumerate(boundary_days)}
    data_dir = staged(
        orders=rows
        + [order("6", "edges", day, value) for day, value in revenue_by_day.items()]
    )
    assert set(
        collect_rows(
            churn.churn_scores(spark, data_dir),
            "customer_id",
            "recency_days",
            "churned",
        )
    ) == {
        ("on day 90", 0, False),
        ("on day 91", 1, True),
        ("edges", 275, False),
    }
    assert collect_rows(
        customer_value.value_scores(spark, data_dir),
        "last_year_revenue",
        "actual_revenue",
    ) == [(6, 24)]


def test_forecast_extrapolates_trend_and_seasonality_and_ignores_outlier(spark, staged):
    def revenue(year, month):
        return (1000 + 20 * ((year - 2020) * 12 + month)) * (2 if month == 12 else 1)

    months = [(year, month) for year in range(2020, 2025) for month in range(1, 13)]
    rows = [order("T", "C", date(*month, 15), revenue(*month), "a") for month in months]
    rows += [
        order("T", "C", date(*month, 15), 3 * revenue(*month), "b") for month in months
    ]
    rows += [order("one-off", "C", "2022-06-01", 900_000, "a")]
    rows += [
        order("T", "C", "2020-01-01", None, "ceased"),
        order("T", "C", "2024-01-01", 5, "later"),
    ]
    result = forecast.channel_forecast(spark, staged(orders=rows)).collect()
    assert [(row.channel, row.month) for row in result] == [
        (channel, f"2024-{month:02d}")
        for channel in ("A", "B", "Ceased")
        for month in range(1, 13)
    ]
    assert (result[0].last_year_revenue, result[0].actual_revenue) == (
        revenue(2023, 1),
        revenue(2024, 1),
    )
    assert [row.forecast_revenue for row in result] == pytest.approx(
        [row.actual_revenue for row in result], rel=0.03
    )


def test_clusters_are_compact_and_converged(spark, sample_dir):
    clusters_pdf = customer_value_clusters(spark, sample_dir).toPandas()
    features = np.log1p(
        clusters_pdf[["recency_days", "orders", "revenue"]].clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters_pdf.cluster) == set(range(5))
    centroids = np.array(
        [features[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster].sum()
        <= 0.3 * (features**2).sum()
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)


def test_clustering_handles_empty_input_and_identical_customers(
    spark, staged, empty_dir
):
    assert customer_value_clusters(spark, empty_dir).count() == 0
    rows = [
        order("1", "refund", value=-5),
        order("2", "unpriced", value=None),
        order("3", "undated", day=None),
    ]
    clusters = collect_by_key(
        customer_value_clusters(spark, staged(orders=rows)), "customer_id"
    )
    expected = {"refund": (0, 1, -5, 0), "unpriced": (0, 1, 0, 0)}
    assert {
        customer_id: tuple(row)[1:] for customer_id, row in clusters.items()
    } == expected


def test_all_clusters_are_used_for_near_identical_customers(spark, staged):
    rows = [order("T", i, value=f"{100_000 + i / 100:.2f}") for i in range(1000)]
    rows += [order("T", f"free {i}", value=0) for i in range(1000)]
    assert {
        row.cluster
        for row in customer_value_clusters(spark, staged(orders=rows)).collect()
    } == set(range(5))


@pytest.mark.parametrize("burst_day", [date(2022, 11, 1), date(2023, 5, 1)])
def test_value_scores_are_robust_to_customer_skew_and_duplicate_bursts(
    spark, sample_dir, burst_day
):
    tables = CleanTables.from_staging(spark, sample_dir)
    is_sampled = pmod(xxhash64("transaction_id"), 3) == 0
    skewed_df = tables.orders.withColumn(
        "customer_id", when(is_sampled, "giant").otherwise(col("customer_id"))
    )
    burst_columns = {
        "transaction_date": lit(burst_day),
        "net_revenue": lit(100),
        "discount_applied": lit(0),
    }
    burst_df = (
        spark.range(20_000)
        .selectExpr("if(id < 10000, 'giant', 'newcomer') as customer_id")
        .withColumns(burst_columns)
    )
    tables.orders = skewed_df.unionByName(burst_df, allowMissingColumns=True)
    scores_pdf = (
        customer_value.value_scores(spark, tables).toPandas().set_index("customer_id")
    )
    assert scores_pdf.predicted_revenue.sum() == pytest.approx(
        scores_pdf.actual_revenue.sum(), rel=0.15
    )
    assert scores_pdf.predicted_revenue["giant"] == pytest.approx(
        scores_pdf.actual_revenue["giant"], rel=0.15
    )


@pytest.mark.parametrize(
    "start", ["2022-01-01", "2022-10-01", "2022-12-30", "2023-01-01", "2023-07-01"]
)
def test_value_scores_outperform_prior_year_baseline_on_short_histories(
    spark, sample_dir, start
):
    tables = CleanTables.from_staging(spark, sample_dir)
    tables.orders = tables.orders.where(col("transaction_date") >= start)
    scores_pdf = customer_value.value_scores(spark, tables).toPandas()
    errors = [
        (scores_pdf[prediction_col] - scores_pdf.actual_revenue).abs().mean()
        for prediction_col in ("predicted_revenue", "last_year_revenue")
    ]
    assert errors[0] < errors[1]
    assert scores_pdf.predicted_revenue.sum() == pytest.approx(
        scores_pdf.actual_revenue.sum(), rel=0.3
    )


@pytest.mark.parametrize(
    "email, social",
    [
        (
            lambda month: 120 * 1.008**month * (1 + (month % 12 > 9)),
            lambda month: 120 * 1.008**month * (1 + (month % 12 in (5, 6))),
        ),
        (lambda month: 50 + 5 * month, lambda month: 350 - 5 * month),
        (lambda month: 200, lambda month: 20),
        (lambda month: 30 * month * (month % 12 == 11), lambda month: 200),
        (lambda month: 600 if month > 33 else 200, lambda month: 200),
        (lambda month: 600 if month > 35 else 200, lambda month: 200),
        (lambda month: 0 if month > 34 else 300, lambda month: 200),
        (
            lambda month: 100 if month > 34 else 300,
            lambda month: 100 if month > 34 else 300,
        ),
    ],
    ids=[
        "opposite seasons",
        "one rises and one falls",
        "nothing but noise",
        "one sells only in December",
        "one triples for good",
        "one triples with the last year",
        "one ends",
        "both drop for good",
    ],
)
def test_forecast_fits_trend_and_seasonality_per_channel(spark, staged, email, social):
    rng = random.Random(0)
    orders = [
        order(
            "T",
            "C",
            date(2020 + month // 12, month % 12 + 1, 15),
            f"{rng.expovariate(0.01):.2f}",
            source,
        )
        for source, volume_fn in (("email", email), ("social", social))
        for month in range(60)
        for _ in range(round(volume_fn(month)))
    ]
    forecast_pdf = forecast.channel_forecast(spark, staged(orders=orders)).toPandas()
    errors = [
        (forecast_pdf[prediction_col] - forecast_pdf.actual_revenue).abs().sum()
        for prediction_col in ("forecast_revenue", "last_year_revenue")
    ]
    assert errors[0] < errors[1]


def test_forecast_is_fitted_without_collect_or_pandas(spark, staged, monkeypatch):
    rows = [
        order("T", "C", date(2021 + month // 12, month % 12 + 1, 15), 100, "a")
        for month in range(36)
    ]
    data_dir = staged(orders=[*rows, order("T", "C", "2023-12-15", 5, "new")])
    df = spark.range(1)
    with monkeypatch.context() as patch:
        for instance, method in (
            (df, "collect"),
            (df, "toPandas"),
            (df.groupBy(), "applyInPandas"),
        ):
            patch.setattr(
                type(instance), method, lambda *_: pytest.fail("a series left Spark")
            )
        forecast_df = forecast.channel_forecast(spark, data_dir)
    assert [row.forecast_revenue for row in forecast_df.collect()] == pytest.approx(
        [100] * 12 + [0] * 12, rel=0.05
    )


def test_unfitted_churn_model_is_flagged_in_quality_metrics(spark, staged, output_dir):
    churn.churn_prediction(
        spark, staged(orders=[order("T", "gone", "2024-01-01")]), output_dir
    )
    assert "not_fitted" in read_quality_metrics(spark, output_dir, "churn_prediction")
    data_dir = staged(
        orders=[order("T", "back", day) for day in ("2024-01-01", "2024-09-01")]
    )
    churn.churn_prediction(spark, data_dir, output_dir)
    assert "not_fitted" not in read_quality_metrics(
        spark, output_dir, "churn_prediction"
    )
