"""Test frequency capping against a sequential reference, and the holdout analysis against hand-computed results."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from marketloom import CleanTables
from marketloom.reports import capping
from marketloom.reports.holdout import email_holdout_by_segment, email_holdout_test
from tests.compare import collect_by_key, collect_rows
from tests.events import shuffle_rows_per_stage, task_metrics
from tests.tables import campaign, customer, order, send

START = datetime(2024, 7, 1, tzinfo=timezone.utc)
CAPS = {"New": 8, "Disengaged": 1, "At-Risk": 3, "VIP": 4, "Active": 6}


def reference_capping(spark, data_dir, min_gap_hours, caps):
    tables = CleanTables.from_staging(spark, data_dir)
    customers = collect_by_key(tables.customers, "customer_id")
    order_dates = defaultdict(set)
    sends_by_customer = defaultdict(set)
    for customer_id, day in collect_rows(
        tables.dated_orders, "customer_id", "transaction_date"
    ):
        order_dates[customer_id].add(day)
    for row in pq.read_table(f"{data_dir}/email_recipients.parquet").to_pylist():
        if (
            not row["held_out"]
            and row["customer_id"] is not None
            and row["customer_id"].strip(" ") in customers
        ):
            sends_by_customer[row["customer_id"].strip(" ")].add(
                (row["sent_at"], row["send_id"], row["opened_at"])
            )
    for customer_id, sends in sends_by_customer.items():
        customer_row, allowed_times, first_send_date = (
            customers[customer_id],
            [],
            min(sends)[0].date(),
        )
        open_dates = {opened_at.date() for *_, opened_at in sends if opened_at}
        for sent_at, send_id, _ in sorted(sends):
            day = sent_at.date()
            stage_conditions = {
                "New": customer_row.signup_date
                and (day - customer_row.signup_date).days <= 90,
                "Disengaged": (
                    day
                    - max(
                        (open_date for open_date in open_dates if open_date < day),
                        default=first_send_date,
                    )
                ).days
                >= 90,
                "At-Risk": not any(
                    1 <= (day - order_date).days <= 59
                    for order_date in order_dates[customer_id]
                ),
                "VIP": customer_row.customer_segment == "High Value",
            }
            stage = next(filter(stage_conditions.get, stage_conditions), "Active")
            suppression_conditions = {
                "no_consent": not customer_row.email_opt_in,
                "over_cap": sum(
                    (ts.year, ts.month) == (day.year, day.month) for ts in allowed_times
                )
                >= caps[stage],
                "too_soon": allowed_times
                and sent_at - allowed_times[-1] < timedelta(hours=min_gap_hours),
            }
            decision = next(
                filter(suppression_conditions.get, suppression_conditions), "allowed"
            )
            allowed_times += [sent_at] * (decision == "allowed")
            yield send_id, customer_id, stage, caps[stage], decision


def assert_capping(spark, data_dir, min_gap_hours=48, **caps):
    result = collect_rows(
        capping.email_frequency_capping(spark, data_dir, min_gap_hours, caps).drop(
            "sent_at"
        )
    )
    assert sorted(result) == sorted(
        reference_capping(spark, data_dir, min_gap_hours, CAPS | caps)
    )


@pytest.mark.parametrize("folder", ["small_dir", "messy_dir", "empty_dir"])
def test_capping_matches_sequential_reference(spark, request, folder):
    assert_capping(spark, request.getfixturevalue(folder))


def test_capping_shuffles_unskewed_sends_twice(spark, staged, as_if_large):
    sends = [send(i, i % 200, START + timedelta(hours=i)) for i in range(4000)]
    data_dir = staged(
        customers=[customer(customer_id) for customer_id in range(200)], sends=sends
    )
    with task_metrics(spark) as tasks:
        assert_capping(spark, data_dir)
    assert sum(shuffle_rows_per_stage(tasks)) < 3 * len(sends)


@pytest.mark.parametrize("gap, phases", [(48, 256), (48, 3), (7.5, 2), (0, 256)])
def test_capping_handles_customers_with_high_send_volume(
    spark, staged, as_if_large, monkeypatch, gap, phases
):
    monkeypatch.setattr(capping, "_PHASES", phases)
    rng = random.Random(0)
    customer_ids = ["dense"] * 4000 + ["busy"] * 300 + ["calm"] * 40
    schedule = [
        (customer_id, START + timedelta(minutes=10 * rng.randrange(25_000)))
        for customer_id in customer_ids
    ]
    data_dir = staged(
        customers=[
            customer(customer_id, "2024-04-20") for customer_id in set(customer_ids)
        ],
        orders=[
            order("T", customer_id, "2024-08-11") for customer_id in set(customer_ids)
        ],
        sends=[
            send(i, customer_id, ts, opened_at=ts if i % 900 == 0 else None)
            for i, (customer_id, ts) in enumerate(schedule)
        ],
    )
    assert_capping(spark, data_dir, gap, Active=20, Disengaged=0)


def test_holdout_uses_seven_day_conversion_window_in_utc(spark, staged):
    sent_at = START + timedelta(hours=23)
    sends = [send(i, i, sent_at, "E", held_out=i >= 40) for i in range(60)]
    sends += [
        sends[0],
        send(60, "unknown", START, "E"),
        send(61, " 0 ", START, "other", unsubscribed=True),
    ]
    order_dates = {
        **dict.fromkeys(range(30), "2024-07-08"),
        40: "2024-07-01",
        41: "2024-07-09",
        42: "2024-06-30",
    }
    data_dir = staged(
        sends=sends,
        customers=[customer(customer_id) for customer_id in range(60)],
        orders=[
            order("T", customer_id, day) for customer_id, day in order_dates.items()
        ]
        * 2,
        campaigns=[campaign("E", name=name) for name in ("Offer", "Digest", None)],
    )
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    standard_error = math.sqrt(0.75 * 0.25 / 40 + 0.05 * 0.95 / 20)
    assert collect_rows(email_holdout_test(tokyo_session, data_dir)) == [
        pytest.approx(
            ("Digest", 40, 20, 0.75, 0.05, 0, 0.7, standard_error, 28, "helps")
        ),
        (None, 1, 0, 1, None, 1, None, None, None, "unclear"),
    ]
    [segment] = collect_rows(email_holdout_by_segment(spark, data_dir))
    assert segment[:6] == ("New", 41, 20, 31 / 41, 0.05, 1)
