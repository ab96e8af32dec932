"""Behavioural customer segmentation using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from marketloom.cleaning import Source, clean_tables
from marketloom.functions.arithmetic import to_dollars, or_zero
from marketloom.functions.columns import alias_columns
from marketloom.reports.buyers import get_measures
from marketloom.sources.workspace import materialize


def _standardise_features(buyers: DataFrame, features: list[Column]) -> list[Column]:
    stddev_columns = (
        when(F.min(feature) < F.max(feature), stddev_pop(feature))
        for feature in features
    )
    means, stddevs = buyers.agg(
        array(*map(avg, features)), array(*stddev_columns)
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]


def _fit_centroids(
    buyers: DataFrame, features: list[Column], clusters: int, seed: int
) -> list[list[float]]:
    """Fit k-means on the distinct feature vectors, weighted by customer count, and return the centroids."""
    points = buyers.groupBy(array(*features).alias("point")).agg(
        count("*").alias("weight")
    )
    # Sort within hash partitions so the random initialisation does not depend on the input partitioning.
    points = materialize(
        points.sortWithinPartitions("point").withColumn(
            "features", array_to_vector("point")
        )
    )
    if len(first_rows := points.take(clusters + 1)) <= clusters:
        return [row.point for row in first_rows] or [[0.0] * len(features)]
    model = KMeans(
        k=clusters, seed=seed, weightCol="weight", initSteps=4, maxIter=60, tol=1e-9
    ).fit(points)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def customer_value_clusters(
    spark: SparkSession, source: Source, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster buyers on log-transformed, standardised recency, orders and revenue. Cluster 0 has the highest spend."""
    orders = clean_tables(spark, source).dated_orders
    totals = materialize(
        orders.groupBy("customer_id").agg(
            *get_measures("last_date", "orders", "revenue")
        )
    )
    latest_date = totals.agg(F.max("last_date")).first()[0]
    buyers = totals.select(
        "customer_id",
        *alias_columns(
            recency_days=datediff(lit(latest_date), "last_date").cast("long"),
            orders="orders",
            revenue=to_dollars(or_zero("revenue")),
        ),
    )
    features = [
        log1p("recency_days"),
        log1p("orders"),
        log1p(greatest("revenue", lit(0.0))),
    ]
    scaled_features = _standardise_features(buyers, features)
    centroids = sorted(
        _fit_centroids(buyers, scaled_features, clusters, seed),
        key=lambda centroid: centroid[::-1],
        reverse=True,
    )
    distances = array(
        *(
            sum(
                F.pow(feature - coord, 2)
                for feature, coord in zip(scaled_features, centroid)
            )
            for centroid in centroids
        )
    )
    return buyers.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
