"""Cleaning rules for email campaign reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, trim, when

from marketloom.cleaning.rules import CleaningRules
from marketloom.functions.arithmetic import to_cents, or_zero, rounded_quotient
from marketloom.functions.columns import alias_columns
from marketloom.functions.parsing import parse_count, parse_date, parse_money
from marketloom.operators.dedup import nulls_highest_precedence
from marketloom.sources.staging import STAGING_CAMPAIGNS

# Send date formats used by email platforms. Dash-separated dates that end in the year are day-first.
DATE_FORMATS = ("YYYY-MM-DD", "MM/DD/YYYY", "DD-MM-YYYY")
_COUNT_COLUMNS = ("emails_sent", "delivered", "opens", "clicks", "unsubscribes")


class CampaignRules(CleaningRules):
    """Deduplicate on id, raw name and raw send date. Resends keep their own rows, so output ids may not be unique.

    Funnel counts are capped at the previous step's count. Caps and rates both use the uncapped counts,
    so an open rate above 100 still exposes bad source data.
    """

    name = "clean_email_campaigns"
    staging = STAGING_CAMPAIGNS
    id_columns = ("campaign_id",)
    date_column = "send_date"
    duplicate_key = ("campaign_id", "campaign_name", "send_date")

    @cached_property
    def precedence(self) -> list[Column]:
        return nulls_highest_precedence("emails_sent")

    @cached_property
    def tie_break(self) -> list[Column]:
        return nulls_highest_precedence(
            "delivered", "opens", "clicks", "unsubscribes", "cost"
        )

    @cached_property
    def parsed(self) -> dict[str, Column]:
        return {
            "send_date": parse_date("send_date", DATE_FORMATS),
            **{column: parse_count(column) for column in _COUNT_COLUMNS},
            "cost": parse_money("cost"),
        }

    @cached_property
    def output(self) -> list[Column]:
        sent, delivered, opens, clicks, unsubscribes = map(col, _COUNT_COLUMNS)
        max_opens = coalesce(delivered, sent)
        return alias_columns(
            campaign_id="campaign_id",
            campaign_name=trim("campaign_name"),
            send_date="send_date",
            emails_sent=sent,
            delivered=when(delivered > sent, sent).otherwise(delivered),
            opens=when(opens > max_opens, max_opens).otherwise(opens),
            clicks=when(clicks > or_zero(opens), opens).otherwise(clicks),
            unsubscribes=unsubscribes,
            cost="cost",
            open_rate_pct=or_zero(rounded_quotient(opens, delivered, times=100)),
            click_through_rate_pct=or_zero(rounded_quotient(clicks, opens, times=100)),
            cost_per_email=or_zero(
                rounded_quotient(to_cents("cost"), sent * 100.0, places=4)
            ),
        )


CAMPAIGNS = CampaignRules()
