"""Organic social post engagement and order attribution reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, countDistinct, struct

from marketloom.cleaning import Source, clean_tables
from marketloom.functions.arithmetic import to_dollars, percent, ratio
from marketloom.functions.columns import alias_columns
from marketloom.functions.dates import day_range_window
from marketloom.operators.distributions import cumulate, median
from marketloom.operators.standings import with_standings
from marketloom.reports.matching import (
    POST_WINDOW_DAYS,
    build_social_calendar,
    get_social_orders,
)

# Bucket width in percentage points. Rates have two decimal places, so a bucket has at most 100,000 distinct values.
_RATE_BAND = 1000


def social_post_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each post's social order totals for the following week, with revenue attributed evenly across posts.

    Posts on the same date have identical metrics, so these are computed per day and joined back to the posts.
    """
    tables = clean_tables(spark, source)
    posts = tables.posts.select("post_id", "post_date").dropna().distinct()
    posts_in_window = F.sum("posts").over(day_range_window("day", -POST_WINDOW_DAYS, 0))
    calendar = (
        build_social_calendar(posts, get_social_orders(tables))
        .withColumn("revenue_per_post", ratio("revenue", posts_in_window))
        .select(
            *alias_columns(
                post_date="day",
                window_orders="window_orders",
                window_revenue=to_dollars("window_revenue"),
                credited_revenue=F.sum("revenue_per_post").over(
                    day_range_window("day", 0, POST_WINDOW_DAYS)
                ),
            )
        )
    )
    return posts.join(broadcast(calendar), "post_date").select(
        "post_id", *calendar.columns
    )


def social_platform_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each platform and post type by pooled engagement rate, and include the median per-post rate."""
    posts = clean_tables(spark, source).posts.withColumn(
        "format", struct("platform", "post_type")
    )
    totals = posts.groupBy("format").agg(
        *alias_columns(
            posts=countDistinct("post_id"),
            total_impressions=F.sum("impressions"),
            total_engagement=F.sum("total_engagement"),
            total_link_clicks=F.sum("link_clicks"),
        )
    )
    rate_counts = posts.groupBy("format", col("engagement_rate_pct").alias("rate")).agg(
        count("*").alias("rows")
    )
    medians = (
        cumulate(rate_counts, ["format"], "rate", _RATE_BAND)
        .groupBy("format")
        .agg(median("rate").alias("median"))
    )
    rate_col = "engagement_rate_pct"
    metrics = totals.join(medians, "format").select(
        "format.*",
        *totals.columns[1:],
        percent("total_engagement", "total_impressions").alias(rate_col),
        col("median").alias("median_post_rate_pct"),
    )
    metrics = with_standings(
        metrics, ranks={"engagement_rank": rate_col}, nulls_first=False
    )
    metrics = with_standings(
        metrics,
        ranks={"rank_in_platform": rate_col},
        within=["platform"],
        nulls_first=False,
    )
    return metrics.orderBy("engagement_rank", "platform", "post_type")
