"""Per-customer measures shared by many reports.

All are plain aggregates, including "first" and "last", which are the min and max of a sortable struct.
Partial aggregation therefore emits one row per customer per task, so a customer with a third of all orders
costs no more to shuffle or join than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from copy import copy
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    isnull,
    lit,
    struct,
    when,
)

from marketloom.cleaning import CleanTables
from marketloom.functions.columns import ColumnOrName, alias_columns
from marketloom.operators.skew import (
    repartition_by_keys,
    is_hot_key,
    lookup,
    estimate_num_partitions,
)
from marketloom.operators.summaries import window_aggregate, union_by_name
from marketloom.sources.scratch import Scratch

# Customers churn after more than CHURN_DAYS without an order; repeat buyers have at least REPEAT_PURCHASES purchases.
CHURN_DAYS = 90
REPEAT_PURCHASES = 3

CHURNED = "Churned"
ACTIVE_REPEAT = "Active Repeat"
ONE_TIME = "One-Time Buyer"
OCCASIONAL = "Occasional"


def order_sort_key(*columns: ColumnOrName) -> Column:
    """Build a struct that sorts orders by date (nulls last), then id, then ``columns``, which it exposes as fields."""
    return struct(
        isnull("transaction_date").alias("undated"),
        "transaction_date",
        "transaction_id",
        *columns,
    )


def is_discounted() -> Column:
    return col("discount_applied") > 0


_MEASURES: dict[str, Callable[[], Column]] = {
    "orders": lambda: count("*"),
    "purchases": lambda: countDistinct("transaction_id"),
    "priced_orders": lambda: count("net_revenue"),
    "discounted_orders": lambda: count_if(is_discounted()),
    "revenue": lambda: F.sum("net_revenue"),
    "items": lambda: F.sum("items_purchased"),
    "discounts": lambda: F.sum("discount_applied"),
    "least_discount": lambda: F.min("discount_applied"),
    "least_order_value": lambda: F.min("order_value"),
    "first_date": lambda: F.min("transaction_date"),
    "last_date": lambda: F.max("transaction_date"),
    "first_channel": lambda: F.min(order_sort_key("referral_source")).referral_source,
    "last_channel": lambda: F.max(order_sort_key("referral_source")).referral_source,
    "first_order_value": lambda: F.min(
        order_sort_key("discount_applied", "order_value")
    ).order_value,
    "first_discount": lambda: F.min(
        order_sort_key("discount_applied")
    ).discount_applied,
    "last_discount": lambda: F.max(order_sort_key("discount_applied")).discount_applied,
}


def get_measures(*names: str) -> list[Column]:
    """Return the named aggregates over clean orders. ``orders`` counts rows; ``purchases`` counts distinct ids."""
    return [_MEASURES[name]().alias(name) for name in names]


def aggregate_by_buyer(tables: CleanTables, *measures: str) -> DataFrame:
    """Return the named measures for each customer with at least one order."""
    if tables.buyer_totals is not None:
        return tables.buyer_totals.select("customer_id", *measures)
    orders = tables.orders
    if "purchases" in measures and not tables.bucketed:
        orders = repartition_by_keys(orders, "customer_id", "transaction_id")
    return orders.groupBy("customer_id").agg(*get_measures(*measures))


def transform_by_customer(
    tables: CleanTables, transform: Callable[[CleanTables], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each part of ``tables`` and union the results.

    The transform must process each customer independently, so that it needs no shuffle on a bucketed part.
    """
    return union_by_name(map(transform, tables.parts or [tables]))


def join_customers(tables: CleanTables, df: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``df``, which must be derived from the orders, to the customer master to add ``columns``."""
    customers = tables.customers.select("customer_id", *columns)
    if tables.bucketed:
        return df.join(customers, "customer_id")
    return lookup(df, customers, "customer_id", sample_from=tables.orders)


def get_customer_measures(tables: CleanTables, *measures: str) -> DataFrame:
    """Return the customer master with the named measures, which are null for customers without orders."""
    return transform_by_customer(
        tables,
        lambda part: part.customers.join(
            aggregate_by_buyer(part, *measures), "customer_id", "left"
        ),
    )


def aggregate_by_group(
    tables: CleanTables, keys: Mapping[str, Column], *aggs: Column
) -> DataFrame:
    """Group orders by ``keys`` and compute ``aggs`` (aliased sums or counts) and the number of distinct ``buyers``."""
    subtotals = transform_by_customer(
        tables,
        lambda part: part.orders.groupBy("customer_id", *alias_columns(**keys)).agg(
            *aggs
        ),
    )
    totals = (
        F.sum(name).alias(name)
        for name in subtotals.columns
        if name not in ("customer_id", *keys)
    )
    return subtotals.groupBy(*keys).agg(count("*").alias("buyers"), *totals)


def bucket_by_customer(tables: CleanTables, scratch: Scratch) -> CleanTables:
    """Return a copy of ``tables`` with orders and customers bucketed by customer, to avoid a shuffle in each report.

    Hot customers that are too large for a bucket go into a separate part, whose orders are spread across all tasks.
    """
    num_buckets = max(
        estimate_num_partitions(tables.orders),
        estimate_num_partitions(tables.customers),
    )
    is_hot = is_hot_key(tables.orders, "customer_id", num_buckets)

    def write_bucketed(df: DataFrame) -> DataFrame:
        return scratch.store_bucketed(
            df.repartition(num_buckets, "customer_id"), "customer_id", num_buckets
        )

    combined = copy(tables)
    regular = copy(tables)
    hot = copy(tables)
    combined.customers = write_bucketed(tables.customers)
    regular.customers, hot.customers = combined.customers.filter(
        ~is_hot
    ), scratch.store(combined.customers.filter(is_hot))
    regular.orders, hot.orders = write_bucketed(
        tables.orders.filter(~is_hot)
    ), scratch.store(tables.orders.filter(is_hot))
    regular.buckets = num_buckets
    combined.orders, combined.parts = union_by_name([regular.orders, hot.orders]), [
        regular,
        hot,
    ]
    return combined


def with_buyer_totals(tables: CleanTables, scratch: Scratch) -> CleanTables:
    """Precompute all measures and the transaction ids shared between customers.

    ``tables`` must come from ``bucket_by_customer``.
    """
    combined, (regular, hot) = copy(tables), map(copy, tables.parts)

    def compute_totals(part: CleanTables) -> DataFrame:
        # Compute the distinct count separately, so that the other measures avoid its grouping by transaction id.
        additive = aggregate_by_buyer(
            part, *(name for name in _MEASURES if name != "purchases")
        )
        return additive.join(
            aggregate_by_buyer(part, "purchases").hint("merge"), "customer_id"
        )

    regular.buyer_totals = scratch.store_bucketed(
        compute_totals(regular), "customer_id", regular.buckets
    )
    hot.buyer_totals = scratch.store(compute_totals(hot))
    combined.buyer_totals, combined.parts = union_by_name(
        [regular.buyer_totals, hot.buyer_totals]
    ), [regular, hot]

    ids = transform_by_customer(
        tables,
        lambda part: part.orders.select("customer_id", "transaction_id").distinct(),
    )
    # Assume that a hot transaction id is shared, to avoid counting its customers in a single task.
    is_hot = is_hot_key(tables.orders, "transaction_id", regular.buckets)
    customer_counts = repartition_by_keys(
        ids.filter(~is_hot), "transaction_id"
    ).withColumn("owners", window_aggregate(count("*"), "transaction_id"))
    combined.shared_ids = scratch.store(
        union_by_name(
            [customer_counts.filter("owners > 1").drop("owners"), ids.filter(is_hot)]
        )
    )
    return combined


def customer_status(as_of: date) -> Column:
    """Classify a customer's status on ``as_of`` using the ``last_date`` and ``purchases`` measures."""
    return (
        when(datediff(lit(as_of), "last_date") > CHURN_DAYS, CHURNED)
        .when(col("purchases") >= REPEAT_PURCHASES, ACTIVE_REPEAT)
        .when(col("purchases") == 1, ONE_TIME)
        .otherwise(OCCASIONAL)
    )
