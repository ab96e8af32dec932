"""Cleaning rules for daily paid ad performance."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, trim, when

from marketloom.cleaning.rules import CleaningRules
from marketloom.functions.arithmetic import to_cents, or_zero, rounded_quotient
from marketloom.functions.columns import alias_columns
from marketloom.functions.parsing import (
    parse_count,
    parse_date,
    parse_money,
    normalize_label,
)
from marketloom.sources.staging import STAGING_ADS

# Date formats used by ad networks. Dates that end in the year are month-first.
DATE_FORMATS = ("YYYY-MM-DD", "MM-DD-YYYY")

# Canonical platform names, keyed by exact match or LIKE pattern on the lowercased, untrimmed label.
PLATFORM_ALIASES = {
    "facebook": "Facebook",
    "fb": "Facebook",
    "instagram": "Instagram",
    "linkedin": "LinkedIn",
}
PLATFORM_PATTERNS = {"%google%": "Google Ads"}


class AdRules(CleaningRules):
    """Keep every row with an ad id. Rates default to 0 when an input is missing, so they can be averaged directly."""

    name = "clean_paid_ads"
    staging = STAGING_ADS
    id_columns = ("ad_id",)
    date_column = "ad_date"

    @cached_property
    def parsed(self) -> dict[str, Column]:
        revenue = col("revenue")
        return {
            "date": parse_date("date", DATE_FORMATS),
            "impressions": parse_count("impressions"),
            "clicks": parse_count("clicks"),
            "spend": parse_money("spend"),
            "revenue": parse_money(
                when(revenue.startswith("$"), replace(revenue, lit("$"))).otherwise(
                    revenue
                )
            ),
            "conversions": parse_count("conversions"),
        }

    @cached_property
    def output(self) -> list[Column]:
        spend_cents = to_cents("spend")
        revenue_cents = to_cents("revenue")
        return alias_columns(
            ad_id="ad_id",
            ad_date="date",
            platform=normalize_label("platform", PLATFORM_ALIASES, PLATFORM_PATTERNS),
            ad_type=trim("ad_type"),
            impressions="impressions",
            clicks="clicks",
            spend="spend",
            revenue="revenue",
            conversions="conversions",
            ctr_pct=or_zero(rounded_quotient("clicks", "impressions", times=100)),
            cpc=or_zero(rounded_quotient(spend_cents, col("clicks") * 100.0)),
            roas=or_zero(rounded_quotient(revenue_cents, spend_cents)),
            roi_pct=or_zero(
                rounded_quotient(revenue_cents - spend_cents, spend_cents, times=100)
            ),
        )


ADS = AdRules()
