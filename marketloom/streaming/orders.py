"""Streaming jobs for incoming orders.

Totals are streaming aggregations: they are partially aggregated before the shuffle, keep fixed-size state per
key and do not depend on arrival order. Each batch emits the updated totals for the affected keys, so writes
are idempotent.
"""

from __future__ import annotations

from operator import gt, le, lt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from marketloom.cleaning import ORDERS, CleanTables
from marketloom.functions.arithmetic import to_dollars, or_zero, ratio, total
from marketloom.functions.columns import alias_columns
from marketloom.functions.tiers import Tiers
from marketloom.operators.skew import lookup
from marketloom.reports.buyers import get_measures
from marketloom.reports.campaigns import POOR_RETURN, STRONG_RETURN
from marketloom.reports.matching import aggregate_orders_by_campaign
from marketloom.sources.stored import StoredTable
from marketloom.sources.workspace import materialize, resolve_output_folder
from marketloom.streaming.runner import append_idempotent, cached, run_stream

# Recommended action for a campaign, based on its return on ad spend (ROAS).
SIGNALS = Tiers(
    (lt, POOR_RETURN, "pause"),
    (le, STRONG_RETURN, "keep"),
    (gt, STRONG_RETURN, "scale"),
    otherwise="unknown",
)


def _read_order_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return ORDERS.clean(ORDERS.staging.read_stream(spark, data_dir, files_per_batch))


def stream_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Clean incoming orders, enrich them with the customer segment and append them to ``linked_transactions``.

    ``link_status`` flags unknown customers and orders dated before signup. Rows with missing IDs go to
    ``quarantine_unidentified_transactions``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = StoredTable(spark, output_dir, "linked_transactions")
    quarantine = StoredTable(spark, output_dir, "quarantine_unidentified_transactions")
    master = CleanTables.from_staging(spark, data_dir).customers
    customers = materialize(
        master.select(
            "customer_id", "customer_segment", "signup_date", lit(True).alias("known")
        )
    )
    link_status = (
        when(isnull("known"), "unknown_customer")
        .when(col("transaction_date") < col("signup_date"), "before_signup")
        .otherwise("ok")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders = ORDERS.clean(batch_df)
        enriched = lookup(orders, customers, "customer_id", "left")
        append_idempotent(
            table,
            enriched.select(
                *orders.columns, "customer_segment", link_status.alias("link_status")
            ),
            batch_id,
        )
        append_idempotent(quarantine, batch_df.filter(~ORDERS.has_ids), batch_id)

    run_stream(
        ORDERS.staging.read_stream(spark, data_dir, files_per_batch),
        table,
        write_batch,
        keep_running,
    )
    return table.read()


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Maintain ``daily_revenue``: orders, discounts and revenue per day and channel, including late-arriving orders."""
    table = StoredTable(
        spark, resolve_output_folder(spark, output_dir), "daily_revenue"
    )
    daily_totals = (
        _read_order_stream(spark, data_dir, files_per_batch)
        .filter(isnotnull("transaction_date"))
        .groupBy("transaction_date", col("referral_source").alias("channel"))
        .agg(
            *get_measures("orders", "discounted_orders"),
            *alias_columns(
                discounts=to_dollars(total("discount_applied")),
                net_revenue=to_dollars(total("net_revenue")),
            ),
        )
    )
    run_stream(
        daily_totals,
        table,
        lambda batch_df, _: table.upsert(batch_df, ["transaction_date", "channel"]),
        keep_running,
    )
    return table.read()


def stream_customer_journeys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Maintain ``customer_journeys``: each buyer's first touch, last touch and lifetime value.

    A late-arriving order can become the first touch.
    """
    table = StoredTable(
        spark, resolve_output_folder(spark, output_dir), "customer_journeys"
    )
    touch_cols = ("first_date", "last_date", "first_channel", "last_channel")
    journeys = (
        _read_order_stream(spark, data_dir, files_per_batch)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                touches=count("*"), lifetime_value=to_dollars(F.sum("net_revenue"))
            ),
            *get_measures(*touch_cols),
        )
    )
    run_stream(
        journeys,
        table,
        lambda batch_df, _: table.upsert(batch_df, ["customer_id"]),
        keep_running,
    )
    return table.read()


def stream_campaign_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Maintain ``campaign_returns``: each campaign's spend, revenue and ROAS, flagging those to pause or scale."""
    output_dir = resolve_output_folder(spark, output_dir)
    table = StoredTable(spark, output_dir, "campaign_returns")
    # Keep totals for unmatched campaign IDs too, since their reports may arrive before the next run.
    order_totals = StoredTable(spark, output_dir, "campaign_order_totals")
    campaigns = CleanTables.from_staging(spark, data_dir).campaigns
    costs = materialize(
        campaigns.groupBy("campaign_id").agg(F.sum("cost").alias("cost"))
    )
    roas = when(col("cost") > 0, ratio(or_zero("revenue"), "cost"))
    metrics = alias_columns(
        spend=to_dollars("cost"),
        orders=or_zero("orders"),
        revenue=to_dollars(or_zero("revenue")),
        roas=roas,
        signal=SIGNALS.label(roas),
    )

    def rebuild_table() -> None:
        table.replace(
            costs.join(order_totals.read(), "campaign_id", "left").select(
                "campaign_id", *metrics
            )
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            order_totals.upsert(batch_df, ["campaign_id"])
            if table.exists():
                table.upsert(
                    costs.join(batch_df, "campaign_id").select("campaign_id", *metrics),
                    ["campaign_id"],
                )
            else:
                rebuild_table()

    if order_totals.exists():
        rebuild_table()
    run_stream(
        aggregate_orders_by_campaign(
            _read_order_stream(spark, data_dir, files_per_batch)
        ),
        table,
        write_batch,
        keep_running,
    )
    return table.read()
