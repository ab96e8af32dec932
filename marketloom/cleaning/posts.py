"""Cleaning rules for organic social media posts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_extract, trim, when

from marketloom.cleaning.rules import CleaningRules
from marketloom.functions.arithmetic import or_zero, rounded_quotient
from marketloom.functions.columns import alias_columns
from marketloom.functions.parsing import parse_count, parse_date, title_case
from marketloom.sources.staging import STAGING_POSTS

# Counts that may be packed into the engagement string, as in "likes:12, comments:3, shares:1".
ENGAGEMENT_COLUMNS = ("likes", "comments", "shares")


class PostRules(CleaningRules):
    """Keep every row with a post id. Counts in the engagement string take precedence over the individual columns."""

    name = "clean_social_media_organic"
    staging = STAGING_POSTS
    id_columns = ("post_id",)
    date_column = "post_date"

    @cached_property
    def parsed(self) -> dict[str, Column]:
        return {
            "post_date": parse_date(trim("post_date")),
            **{
                column: parse_count(column)
                for column in ("impressions", *ENGAGEMENT_COLUMNS, "link_clicks")
            },
        }

    @cached_property
    def output(self) -> list[Column]:
        engagement_counts = {
            name: coalesce(_parse_engagement_count(name), name)
            for name in ENGAGEMENT_COLUMNS
        }
        total_engagement = sum(
            or_zero(count).cast("long") for count in engagement_counts.values()
        )
        return alias_columns(
            post_id="post_id",
            post_date="post_date",
            platform=title_case(trim("platform")),
            post_type=trim("post_type"),
            impressions="impressions",
            **engagement_counts,
            link_clicks="link_clicks",
            total_engagement=total_engagement,
            engagement_rate_pct=or_zero(
                rounded_quotient(total_engagement, "impressions", times=100)
            ),
        )


def _parse_engagement_count(name: str) -> Column:
    digits = regexp_extract("engagement_string", f"{name}:([0-9]+)", 1)
    return when(digits != "", digits.try_cast("int"))


POSTS = PostRules()
