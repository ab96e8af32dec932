"""Check orders for the referential integrity and chronological consistency that the reports assume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from marketloom.cleaning import Source, clean_tables
from marketloom.functions.arithmetic import to_dollars, total
from marketloom.operators.summaries import build_summary_rows, union_by_name
from marketloom.reports.buyers import get_measures


def _summarize_failures(order_groups: DataFrame, **checks: Column) -> DataFrame:
    """Return one summary row per check. Each input row aggregates orders that pass or fail together."""
    orders = col("orders")
    revenue = col("revenue")
    return build_summary_rows(
        order_groups,
        ("check_name", "checked_rows", "failed_rows", "failed_revenue"),
        {
            name: (
                total(orders),
                total(when(failed, orders)),
                to_dollars(total(when(failed, revenue))),
            )
            for name, failed in checks.items()
        },
    )


def transaction_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and revenue of orders failing each of seven integrity checks. An order may fail several.

    Orders are pre-aggregated by key and day before each join, so even a hot key is bounded by the number of days.
    """
    tables = clean_tables(spark, source)
    day = col("transaction_date")
    measures = get_measures("orders", "revenue")

    customers = tables.customers.select(
        "customer_id", "signup_date", lit(True).alias("known")
    )
    by_customer = (
        tables.orders.groupBy("customer_id", day)
        .agg(*measures)
        .join(customers, "customer_id", "left")
    )

    first_sends = tables.campaigns.groupBy("campaign_id").agg(
        F.min("send_date").alias("first_send")
    )
    by_campaign = (
        tables.orders.groupBy(
            "campaign_reference", day, (col("net_revenue") < 0).alias("negative")
        )
        .agg(*measures)
        .join(first_sends, col("campaign_reference") == col("campaign_id"), "left")
    )
    by_transaction = tables.orders.groupBy("transaction_id").agg(*measures)

    return union_by_name(
        [
            _summarize_failures(
                by_customer,
                unknown_customer=isnull("known"),
                before_signup=day < col("signup_date"),
            ),
            _summarize_failures(
                by_campaign,
                unknown_campaign=isnotnull("campaign_reference")
                & isnull("campaign_id"),
                before_send=day < col("first_send"),
                negative_revenue=col("negative"),
                undated=day.isNull(),
            ),
            _summarize_failures(by_transaction, repeated_id=col("orders") > 1),
        ]
    )
