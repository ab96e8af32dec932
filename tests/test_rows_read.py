"""Test how many rows jobs scan with large-input query plans, including eagerly evaluated steps."""

from datetime import date, timedelta

import pytest
from marketloom.catalog import JOBS
from marketloom.sources import layout
from tests.events import count_scanned_rows, rows_scanned
from tests.tables import campaign, order

pytestmark = pytest.mark.usefixtures("as_if_large")

ORDERS = "staging_customer_transactions"


def day(offset):
    return date(2020, 1, 1) + timedelta(days=offset % 1000)


def test_campaign_report_batch_scans_only_affected_date_range(
    spark, staged, output_dir
):
    data_dir = staged(campaigns=[campaign(i, day(i)) for i in range(20_000)])
    JOBS["stream_email_pressure"](spark, data_dir, output_dir)
    staged(campaigns=[campaign("late", day(400))])
    with rows_scanned(spark) as scanned:
        JOBS["stream_email_pressure"](spark, data_dir, output_dir)
    assert 0 < count_scanned_rows(scanned, "current_campaign_reports") < 4000
