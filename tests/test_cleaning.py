"""Test each cleaning rule on hand-written rows. The dirty values are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom import CleanTables
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.tables import ad, campaign, customer, order, post


@pytest.fixture
def cleaned(spark, staged):
    return lambda **rows_by_table: CleanTables.from_staging(
        spark, staged(**rows_by_table)
    )


def test_campaign_deduplication_compares_counts_as_strings(cleaned):
    rows = [campaign("text", sent=10), campaign(" text ", sent=9)]
    rows += [campaign("null", sent=9), campaign("null", sent=None)]
    rows += [
        campaign("resent", "2024-02-01"),
        campaign("resent", "01-02-2024"),
        campaign(None),
        campaign(""),
    ]
    expected = [
        ("text", 9),
        ("null", None),
        ("resent", 100),
        ("resent", 100),
        ("", 100),
    ]
    assert_same_rows(
        collect_rows(cleaned(campaigns=rows).campaigns, "campaign_id", "emails_sent"),
        expected,
    )


def test_campaign_caps_and_rates_use_uncapped_counts(cleaned):
    rows = [
        campaign("over", sent=100, delivered=120, opens=150, clicks=160),
        campaign("undelivered", sent=100, delivered=None, opens=150, clicks=3),
        campaign("unopened", sent=0, delivered=0, opens=None, clicks=3),
    ]
    rate_columns = ("open_rate_pct", "click_through_rate_pct", "cost_per_email")
    columns = ("campaign_id", "delivered", "opens", "clicks", *rate_columns)
    assert_same_rows(
        collect_rows(cleaned(campaigns=rows).campaigns, *columns),
        [
            ("over", 100, 120, 150, 125.0, 106.67, 0.5),
            ("undelivered", None, 100, 3, 0.0, 2.0, 0.5),
            ("unopened", 0, None, None, 0.0, 0.0, 0.0),
        ],
    )


def test_dashed_dates_are_day_first_for_campaigns_and_month_first_for_ads(cleaned):
    tables = cleaned(
        campaigns=[campaign("E", "03-04-2024")], ads=[ad("A", "03-04-2024")]
    )
    assert (tables.campaigns.first().send_date, tables.ads.first().ad_date) == (
        date(2024, 4, 3),
        date(2024, 3, 4),
    )


def test_ad_platforms_are_standardised(cleaned):
    cases = {
        " my_GOOGLE ": "Google Ads",
        "FB": "Facebook",
        " fb ": "Fb",
        "LINKEDIN": "LinkedIn",
    }
    cases |= {"linkedin ": "Linkedin", "clip-loop": "Clip-Loop", "": "", None: None}
    ads_df = cleaned(
        ads=[ad(ad_id, platform=raw) for ad_id, raw in enumerate(cases)]
    ).ads
    assert [row.platform for row in ads_df.orderBy("ad_id").collect()] == list(
        cases.values()
    )


def test_missing_ad_revenue_yields_zero_roi(cleaned):
    cases = {
        "$ 25$": (Decimal(25), 150.0),
        " $25": (None, 0.0),
        "": (None, 0.0),
        "0": (Decimal(0), -100.0),
    }
    ads_df = cleaned(
        ads=[ad(ad_id, spend=10, revenue=raw) for ad_id, raw in enumerate(cases)]
    ).ads
    assert collect_rows(ads_df.orderBy("ad_id"), "revenue", "roi_pct") == list(
        cases.values()
    )


def test_engagement_metrics_fall_back_to_individual_columns(cleaned):
    rows = [
        post(
            "1",
            packed="dislikes:4 likes:9, shares:1",
            likes=50,
            comments="2.9",
            impressions=800,
        ),
        post(
            "2", packed="Likes:7 shares:99999999999", likes=3, shares=5, impressions=0
        ),
        post("3", likes=2**31 - 1, comments=2**31 - 1, impressions=None),
    ]
    posts_df = cleaned(posts=rows).posts.orderBy("post_id")
    assert collect_rows(
        posts_df,
        "likes",
        "comments",
        "shares",
        "total_engagement",
        "engagement_rate_pct",
    ) == [
        (4, 2, 1, 7, 0.88),
        (3, None, 5, 8, 0.0),
        (2**31 - 1, 2**31 - 1, None, 2**32 - 2, 0.0),
    ]


def test_standardises_order_sources_and_derives_revenue(cleaned):
    rows = [
        order(
            "1",
            "C",
            value="10.005",
            discount="n/a",
            items=2,
            source="brand PAID-search",
        ),
        order("2", "", value=5, discount=8, items=0, source=" "),
        order("3", "C", value="", discount=1, source="search paid"),
        order("4", None),
        order(None, "C"),
    ]
    orders_df = cleaned(orders=rows).orders.orderBy("transaction_id")
    assert collect_rows(
        orders_df, "referral_source", "net_revenue", "avg_item_value"
    ) == [
        ("Paid Search", Decimal("10.01"), 5.01),
        ("Unknown", Decimal(-3), None),
        ("Search Paid", None, None),
    ]


def test_customer_deduplication_keeps_most_complete_record(cleaned):
    rows = [
        customer("age", age="", state=None, segment="wins"),
        customer(" age", "2024-06-01", age=None),
    ]
    rows += [
        customer("state", state="", segment="wins"),
        customer("state", "2024-06-01", state=None),
    ]
    rows += [customer("signup", None, segment="wins"), customer("signup", "2024-06-01")]
    deduplicated = collect_rows(
        cleaned(customers=rows).customers, "customer_id", "customer_segment"
    )
    assert_same_rows(
        deduplicated, [("age", "wins"), ("state", "wins"), ("signup", "wins")]
    )


def test_assigns_age_groups_and_parses_opt_in(cleaned):
    age_groups = {
        18: "18-24",
        25: "25-34",
        44: "35-44",
        54: "45-54",
        55: "55-64",
        "100.9": "65+",
    }
    age_groups |= {"17.9": "Unknown", 101: "Unknown"}
    opt_ins = {
        " yes ": True,
        "t": True,
        "1": True,
        "1.0": False,
        "pending": False,
        None: False,
    }
    rows = [customer(f"age {age}", age=age) for age in age_groups] + [
        customer(f"<{raw}>", opt_in=raw) for raw in opt_ins
    ]
    customers = collect_by_key(cleaned(customers=rows).customers, "customer_id")
    assert {age: customers[f"age {age}"].age_group for age in age_groups} == age_groups
    assert {raw: customers[f"<{raw}>"].email_opt_in for raw in opt_ins} == opt_ins
