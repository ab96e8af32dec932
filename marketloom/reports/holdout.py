"""Incremental lift of email, from a holdout experiment that withholds a random share of each mailing as a control."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    try_divide,
    when,
)

from marketloom.cleaning import CleanTables, clean_tables
from marketloom.functions.columns import alias_columns
from marketloom.functions.dates import day_range_window
from marketloom.operators.summaries import union_by_name
from marketloom.reports.campaigns import CONFIDENCE_ERRORS
from marketloom.sources.recipients import read_recipients
from marketloom.sources.scratch import store

# Conversion window: a send converts if the customer orders on the send date or within this many days after it.
CONVERSION_DAYS = 7


def _count_outcomes(
    tables: CleanTables, recipients: DataFrame, group_key: str
) -> DataFrame:
    """Count sends, conversions and unsubscribes of known customers, grouped by a recipient log or customer column."""
    sends = store(
        recipients.select(
            "customer_id", "day", "campaign_id", "held_out", "unsubscribed"
        )
    )
    orders = tables.dated_orders.select(
        "customer_id", *alias_columns(day="transaction_date", ordered=lit(True))
    )
    # Pre-aggregate to one row per customer and day, which bounds skew and avoids joining sends to orders.
    daily = union_by_name(
        [sends.select("customer_id", "day", lit(True).alias("sent")), orders]
    )
    daily = daily.groupBy("customer_id", "day").agg(
        *alias_columns(sent=F.max("sent"), ordered=F.max("ordered"))
    )
    has_order_in_window = (
        count("ordered").over(
            day_range_window("day", 0, CONVERSION_DAYS, "customer_id")
        )
        > 0
    )
    daily = daily.withColumn("converts", has_order_in_window).filter("sent")
    daily = store(
        daily.join(
            tables.customers.select("customer_id", "customer_segment"), "customer_id"
        )
    )

    held_out = col("held_out")
    converted = col("converts")
    counts = alias_columns(
        mailed_sends=count_if(~held_out),
        held_out_sends=count_if(held_out),
        mailed_conversions=count_if(~held_out & converted),
        held_out_conversions=count_if(held_out & converted),
        unsubscribes=count_if(~held_out & col("unsubscribed")),
    )
    return sends.join(daily, ["customer_id", "day"]).groupBy(group_key).agg(*counts)


def _summarize_lift(counts: DataFrame, group_key: str) -> DataFrame:
    def conversion_rate(arm: str) -> Column:
        return try_divide(F.sum(f"{arm}_conversions"), F.sum(f"{arm}_sends"))

    def variance(arm: str) -> Column:
        return try_divide(
            conversion_rate(arm) * (1 - conversion_rate(arm)), F.sum(f"{arm}_sends")
        )

    lift = conversion_rate("mailed") - conversion_rate("held_out")
    std_error = sqrt(variance("mailed") + variance("held_out"))
    margin = CONFIDENCE_ERRORS * std_error
    metrics = alias_columns(
        mailed_sends=F.sum("mailed_sends"),
        held_out_sends=F.sum("held_out_sends"),
        mailed_rate=conversion_rate("mailed"),
        held_out_rate=conversion_rate("held_out"),
        unsubscribes=F.sum("unsubscribes"),
        lift=lift,
        std_error=std_error,
        extra_conversions=lift * F.sum("mailed_sends"),
        verdict=when(lift > margin, "helps")
        .when(lift < -margin, "hurts")
        .otherwise("unclear"),
    )
    return (
        counts.groupBy(group_key)
        .agg(*metrics)
        .orderBy(desc("extra_conversions"), group_key)
    )


def email_holdout_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 7-day conversion rates of mailed and held-out customers per campaign name.

    The ``verdict`` is 'helps' or 'hurts' where the ``lift`` is significant at the 5% level. A campaign with several
    names uses the first alphabetically, and unknown campaigns are grouped into one row with a null name.
    """
    tables = clean_tables(spark, data_dir)
    campaign_names = tables.campaigns.groupBy("campaign_id").agg(
        F.min("campaign_name").alias("campaign_name")
    )
    counts = _count_outcomes(tables, read_recipients(spark, data_dir), "campaign_id")
    return _summarize_lift(
        counts.join(campaign_names, "campaign_id", "left"), "campaign_name"
    )


def email_holdout_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``email_holdout_test`` metrics per customer segment, to show where email helps or hurts."""
    counts = _count_outcomes(
        clean_tables(spark, data_dir),
        read_recipients(spark, data_dir),
        "customer_segment",
    )
    return _summarize_lift(counts, "customer_segment")
