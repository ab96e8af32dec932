"""Cleaning rules for customer orders."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, trim

from marketloom.cleaning.rules import CleaningRules
from marketloom.functions.arithmetic import to_cents, rounded_quotient
from marketloom.functions.columns import alias_columns
from marketloom.functions.parsing import (
    MONEY_TYPE,
    parse_count,
    parse_date,
    parse_money,
    normalize_label,
)
from marketloom.sources.staging import STAGING_ORDERS

# Canonical referral sources, keyed by exact match or LIKE pattern on the lowercased, trimmed label.
SOURCE_ALIASES = {
    "": "Unknown",
    "email": "Email",
    "social": "Social",
    "organic": "Organic",
    "direct": "Direct",
}
SOURCE_PATTERNS = {"%paid%search%": "Paid Search"}


class OrderRules(CleaningRules):
    """Keep all rows with both ids, including duplicates. Null discounts become 0; null values give null revenue."""

    name = "clean_customer_transactions"
    staging = STAGING_ORDERS
    id_columns = ("transaction_id", "customer_id")
    date_column = "transaction_date"

    @cached_property
    def parsed(self) -> dict[str, Column]:
        return {
            "transaction_date": parse_date(trim("transaction_date")),
            "order_value": parse_money("order_value"),
            "items_purchased": parse_count("items_purchased"),
            "discount_applied": parse_money("discount_applied"),
        }

    @cached_property
    def output(self) -> list[Column]:
        source = coalesce(trim("referral_source"), lit(""))
        discount = coalesce("discount_applied", lit(0).cast(MONEY_TYPE))
        return alias_columns(
            transaction_id="transaction_id",
            customer_id="customer_id",
            transaction_date="transaction_date",
            order_value="order_value",
            items_purchased="items_purchased",
            referral_source=normalize_label(source, SOURCE_ALIASES, SOURCE_PATTERNS),
            campaign_reference=nullif(trim("campaign_reference"), lit("")),
            discount_applied=discount,
            net_revenue=col("order_value") - discount,
            avg_item_value=rounded_quotient(
                to_cents("order_value"), col("items_purchased") * 100.0
            ),
        )


ORDERS = OrderRules()
