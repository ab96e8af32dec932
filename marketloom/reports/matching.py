"""Attribute orders to email campaigns and social posts.

Both relationships are many-to-many: campaign ids are not unique, and an order matches every post of the past week.
To avoid join fan-out, both sides are pre-aggregated by campaign id or by day, and a sum over matched pairs is
computed as a product of the totals.
"""

from __future__ import annotations

from copy import copy
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    raise_error,
    sequence,
    when,
)

from marketloom.cleaning import CleanTables
from marketloom.functions.arithmetic import or_zero, total
from marketloom.functions.columns import alias_columns
from marketloom.functions.dates import day_range_window
from marketloom.operators.skew import lookup
from marketloom.operators.summaries import union_by_name
from marketloom.reports.buyers import get_measures
from marketloom.sources.scratch import store

EMAIL = "Email"
PAID_ADS = "Paid Ads"
SOCIAL_ORGANIC = "Social Organic"

# Orders from this source are attributed to a post if placed on the post date or within this many days after it.
SOCIAL_SOURCE = "Social"
POST_WINDOW_DAYS = 7

CAMPAIGN_FIGURES = (
    "emails_sent",
    "delivered",
    "opens",
    "clicks",
    "unsubscribes",
    "cost",
)

# The product of two large totals can overflow 64 bits.
WIDE_COUNT = "decimal(19,0)"


def sum_over_pairs(column: str, wide_totals: bool) -> Column:
    """Cast a sum over matched pairs to decimal(38,0) if ``wide_totals``, else to bigint, raising on overflow."""
    if wide_totals:
        return col(column).cast("decimal(38,0)")
    overflow_error = raise_error(
        f"the total of {column} over all matches exceeds 64 bits; set wide_totals to get it"
    )
    return when(
        isnotnull(column), coalesce(col(column).try_cast("long"), overflow_error)
    )


def with_attributable_orders(tables: CleanTables, include_social: bool) -> CleanTables:
    """Return a copy of ``tables`` with only the orders attributable to email and, if ``include_social``, to posts.

    The orders are parsed once and materialized as a narrow table, for reports that read them several times.
    """
    is_attributable = isnotnull("campaign_reference")
    columns = ["transaction_id", "campaign_reference", "net_revenue"]
    if include_social:
        is_attributable |= col("referral_source") == SOCIAL_SOURCE
        columns += ["referral_source", "transaction_date"]
    filtered = copy(tables)
    filtered.orders, filtered.buyer_totals = (
        store(tables.orders.filter(is_attributable).select(*columns)),
        None,
    )
    return filtered


def aggregate_orders_by_campaign(orders: DataFrame) -> DataFrame:
    """Return the number of ``orders`` and their ``revenue`` for each referenced ``campaign_id``."""
    campaign_orders = orders.filter(isnotnull("campaign_reference"))
    return campaign_orders.groupBy(col("campaign_reference").alias("campaign_id")).agg(
        *get_measures("orders", "revenue")
    )


def aggregate_campaign_conversions(tables: CleanTables, *columns: str) -> DataFrame:
    """Sum ``conversions`` and ``revenue`` over campaign-order pairs, grouped by campaign id and ``columns``.

    Every campaign row in a group matches every order that references its id, so two rows double both metrics.
    """
    campaign_counts = tables.campaigns.groupBy("campaign_id", *columns).agg(
        count("*").alias("copies")
    )
    return lookup(
        campaign_counts,
        aggregate_orders_by_campaign(tables.orders),
        "campaign_id",
        "left",
    ).select(
        "campaign_id",
        *columns,
        *alias_columns(
            conversions=or_zero("orders") * col("copies"),
            revenue=or_zero("revenue") * col("copies"),
        ),
    )


def aggregate_campaign_totals(tables: CleanTables, *columns: str) -> DataFrame:
    """Return the row count (``copies``), summed metrics and the id's order totals per campaign id and ``columns``."""
    totals = tables.campaigns.groupBy("campaign_id", *columns).agg(
        count("*").alias("copies"),
        *(F.sum(name).alias(name) for name in CAMPAIGN_FIGURES),
    )
    # The join key can only be skewed when extra grouping columns give one id many rows.
    join = partial(lookup, totals) if columns else totals.join
    return join(aggregate_orders_by_campaign(tables.orders), "campaign_id", "left")


def aggregate_campaign_order_pairs(tables: CleanTables, *columns: str) -> DataFrame:
    """Scale :func:`aggregate_campaign_totals` to sums over campaign-order pairs.

    A campaign without orders counts once.
    """
    match_count = coalesce("orders", lit(1)).cast(WIDE_COUNT)
    return aggregate_campaign_totals(tables, *columns).withColumns(
        {
            "revenue": col("revenue") * col("copies"),
            **{name: col(name) * match_count for name in CAMPAIGN_FIGURES},
        }
    )


def count_conversions_by_name(tables: CleanTables) -> DataFrame:
    """Count the distinct transaction ids (``conversions``) per campaign ``name``.

    A campaign id may have many names. Transaction ids attributed to a single campaign cannot be double-counted for
    a name, so they are pre-aggregated per campaign before the join to names. Only shared ids need a distinct count.
    """
    campaign_orders = tables.orders.filter(
        isnotnull("campaign_reference") & isnotnull("transaction_id")
    )
    attributions = campaign_orders.select(
        "campaign_reference", "transaction_id"
    ).distinct()
    shared_ids = (
        attributions.groupBy("transaction_id")
        .count()
        .filter("count > 1")
        .withColumn("shared", lit(True))
    )
    purchases = (
        lookup(
            attributions,
            shared_ids.drop("count"),
            "transaction_id",
            "left",
            sample_from=campaign_orders,
        )
        .groupBy(
            "campaign_reference",
            when(col("shared"), col("transaction_id")).alias("shared_id"),
        )
        .agg(count_if(isnull("shared")).alias("sole_ids"))
    )
    names = tables.campaigns.select(
        *alias_columns(campaign_reference="campaign_id", name="campaign_name")
    ).distinct()
    return (
        lookup(purchases, names, "campaign_reference", sample_from=campaign_orders)
        .groupBy("name")
        .agg((F.sum("sole_ids") + countDistinct("shared_id")).alias("conversions"))
    )


def get_campaign_ids(tables: CleanTables) -> DataFrame:
    """Return the distinct campaign ids, aliased to the orders' join key, ``campaign_reference``."""
    return tables.campaigns.select(
        col("campaign_id").alias("campaign_reference")
    ).distinct()


def get_campaign_orders(tables: CleanTables) -> DataFrame:
    """Return the orders that reference a known campaign, without join fan-out."""
    campaign_orders = tables.orders.filter(isnotnull("campaign_reference"))
    return lookup(
        campaign_orders, get_campaign_ids(tables), "campaign_reference", "left_semi"
    )


def get_social_orders(tables: CleanTables) -> DataFrame:
    return tables.orders.filter(col("referral_source") == SOCIAL_SOURCE)


def get_orders_in_post_window(tables: CleanTables) -> DataFrame:
    """Return the social orders within any post's attribution window, without join fan-out."""
    post_days = tables.posts.select("post_date").distinct()
    window_dates = explode(
        sequence("post_date", date_add("post_date", POST_WINDOW_DAYS))
    )
    calendar = post_days.select(window_dates.alias("transaction_date")).distinct()
    return get_social_orders(tables).join(
        broadcast(calendar), "transaction_date", "left_semi"
    )


def build_social_calendar(
    posts: DataFrame, orders: DataFrame, *post_metrics: str
) -> DataFrame:
    """Aggregate posts and social orders to one row per ``day``, with totals over that day's attribution window.

    Each row has the number of ``posts``, the sums of ``post_metrics``, the day's ``orders`` and ``revenue``, and
    ``window_orders`` and ``window_revenue``. Undated posts are grouped under a null day with no orders.
    """
    events = union_by_name(
        [
            posts.select(
                col("post_date").alias("day"), lit(1).alias("posts"), *post_metrics
            ),
            orders.filter(isnotnull("transaction_date")).select(
                *alias_columns(
                    day="transaction_date", orders=lit(1), revenue="net_revenue"
                )
            ),
        ]
    )
    daily = events.groupBy("day").agg(
        *(total(name).alias(name) for name in ("posts", "orders", "revenue")),
        *(F.sum(name).alias(name) for name in post_metrics),
    )
    window = day_range_window("day", 0, POST_WINDOW_DAYS)
    return daily.withColumns(
        {f"window_{name}": F.sum(name).over(window) for name in ("orders", "revenue")}
    )
