"""Test report aggregation rules and options on datasets small enough to verify by hand."""

import pytest
from marketloom.reports import (
    social,
)
from tests.compare import assert_same_rows, collect_rows
from tests.tables import ad, campaign, order, post


@pytest.fixture
def three_channels(staged):
    social_order_dates = {"S1": "2024-01-02", "S2": "2024-01-09", "S3": "2024-01-10"}
    return staged(
        campaigns=[campaign("E1", cost=50), campaign("E2", cost=20)],
        ads=[ad("A1", spend=10, revenue=30)],
        posts=[post("P1", "2024-01-01"), post("P2", "2024-01-02"), post("P3", None)],
        orders=[order(f"T{i}", "C", value=40, campaign="E1") for i in range(3)]
        + [
            order(transaction_id, "C", day, value=10, source="social")
            for transaction_id, day in social_order_dates.items()
        ],
    )


def test_attribution_splits_order_revenue_across_preceding_posts(spark, three_channels):
    attribution_df = social.social_post_attribution(spark, three_channels)
    rows = collect_rows(attribution_df, "post_id", "window_orders", "credited_revenue")
    assert_same_rows(rows, [("P1", 1, 5.0), ("P2", 2, 15.0)])
