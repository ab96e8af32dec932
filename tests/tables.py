"""Builders for small raw tables. All rows, including the deliberately corrupted values, are synthetic test data."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketloom.sources import staging

# Disable automatic broadcast joins and partition coalescing so that small tables get the query plans of large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_DELIVERY_FIELDS = [("update_id", pa.int64()), ("loaded_at", _TIMESTAMP_TYPE)]
_SEND_FIELDS = [
    ("send_id", pa.int64()),
    ("campaign_id", pa.string()),
    ("customer_id", pa.string()),
    ("sent_at", _TIMESTAMP_TYPE),
]
_SEND_FIELDS += [
    ("held_out", pa.bool_()),
    ("opened_at", _TIMESTAMP_TYPE),
    ("unsubscribed", pa.bool_()),
]


def _string_fields(table):
    return [(column, pa.string()) for column in table.columns]


TABLE_SCHEMAS = {
    "campaigns": (
        staging.STAGING_CAMPAIGNS.name,
        _string_fields(staging.STAGING_CAMPAIGNS),
    ),
    "ads": (staging.STAGING_ADS.name, _string_fields(staging.STAGING_ADS)),
    "posts": (staging.STAGING_POSTS.name, _string_fields(staging.STAGING_POSTS)),
    "orders": (staging.STAGING_ORDERS.name, _string_fields(staging.STAGING_ORDERS)),
    "customers": (
        staging.STAGING_CUSTOMERS.name,
        _string_fields(staging.STAGING_CUSTOMERS),
    ),
    "campaign_updates": (
        "email_campaign_updates",
        _DELIVERY_FIELDS + _string_fields(staging.STAGING_CAMPAIGNS),
    ),
    "order_updates": (
        "transaction_updates",
        _DELIVERY_FIELDS + _string_fields(staging.STAGING_ORDERS),
    ),
    "customer_updates": (
        "customer_master_updates",
        _DELIVERY_FIELDS + _string_fields(staging.STAGING_CUSTOMERS),
    ),
    "uploads": (
        "csv_exports",
        [("file_id", pa.int64()), ("target_table", pa.string()), ("body", pa.string())],
    ),
    "sends": ("email_recipients", _SEND_FIELDS),
}


def write_tables(data_dir: Path, files: int = 1, **rows_by_table) -> str:
    """Append rows, given as dicts, to the tables in ``data_dir``. Omitted tables get no rows; omitted columns are null."""
    assert rows_by_table.keys() <= TABLE_SCHEMAS.keys()
    for alias, (table_name, fields) in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{table_name}.parquet"
        rows = rows_by_table.get(alias, [])
        table_dir.mkdir(parents=True, exist_ok=True)
        num_existing_files = len(list(table_dir.iterdir()))
        if rows or not num_existing_files:
            for file_index in range(files):
                part = pa.Table.from_pylist(rows[file_index::files], pa.schema(fields))
                # Write under a name that Spark ignores, then rename, so a running stream never reads a partial file.
                pq.write_table(part, table_dir / "_arriving")
                (table_dir / "_arriving").rename(
                    table_dir / f"part-{num_existing_files + file_index:03d}.parquet"
                )
    return str(data_dir)


def _stringify_values(**values):
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def order(
    transaction_id,
    customer_id,
    day="2024-01-01",
    value=10,
    source="email",
    campaign=None,
    discount=0,
    items=1,
):
    return _stringify_values(
        transaction_id=transaction_id,
        customer_id=customer_id,
        transaction_date=day,
        order_value=value,
        items_purchased=items,
        referral_source=source,
        campaign_reference=campaign,
        discount_applied=discount,
    )


def customer(
    customer_id,
    signup_date="2024-01-01",
    age=30,
    state="CA",
    segment="New",
    opt_in="yes",
    lifetime_orders=1,
):
    return _stringify_values(
        customer_id=customer_id,
        signup_date=signup_date,
        age=age,
        state=state,
        customer_segment=segment,
        email_opt_in=opt_in,
        lifetime_orders=lifetime_orders,
    )


def campaign(
    campaign_id,
    day="2024-01-01",
    name="Digest",
    sent=100,
    delivered=90,
    opens=45,
    clicks=9,
    unsubscribes=1,
    cost=50,
):
    return _stringify_values(
        campaign_id=campaign_id,
        campaign_name=name,
        send_date=day,
        emails_sent=sent,
        delivered=delivered,
        opens=opens,
        clicks=clicks,
        unsubscribes=unsubscribes,
        cost=cost,
    )


def ad(
    ad_id,
    day="2024-01-01",
    platform="fb",
    spend=10,
    revenue=20,
    kind="Banner",
    impressions=100,
    clicks=5,
    conversions=1,
):
    return _stringify_values(
        ad_id=ad_id,
        date=day,
        platform=platform,
        ad_type=kind,
        impressions=impressions,
        clicks=clicks,
        spend=spend,
        revenue=revenue,
        conversions=conversions,
    )


def post(
    post_id,
    day="2024-01-01",
    platform="instagram",
    kind="Photo",
    impressions=100,
    packed=None,
    **counts,
):
    return _stringify_values(
        post_id=post_id,
        post_date=day,
        platform=platform,
        post_type=kind,
        impressions=impressions,
        engagement_string=packed,
        **counts,
    )


def delivery(update_id, day_of_january, row):
    return {
        "update_id": update_id,
        "loaded_at": datetime(2025, 1, day_of_january, tzinfo=timezone.utc),
        **row,
    }


def send(
    send_id,
    customer_id,
    sent_at,
    campaign=None,
    held_out=False,
    opened_at=None,
    unsubscribed=False,
):
    outcome = {
        "held_out": held_out,
        "opened_at": opened_at,
        "unsubscribed": unsubscribed,
    }
    return {
        "send_id": send_id,
        "sent_at": sent_at,
        **_stringify_values(customer_id=customer_id, campaign_id=campaign),
        **outcome,
    }


def generate_dirty_tables(
    seed: int, size: int = 60, dirty_rate: float = 0.15
) -> dict[str, list[dict]]:
    """Generate random low-cardinality tables, so that ties, duplicates, zeros and boundary values are common.

    Orders are skewed: one customer and one campaign each account for about a third of them.
    """
    rng = random.Random(seed)

    def sample_value(typical_values, dirty_values=()):
        return (
            rng.choice([None, "", " ", *dirty_values])
            if rng.random() < dirty_rate
            else rng.choice(typical_values)
        )

    def sample_key(prefix, cardinality):
        malformed_keys = [f" {prefix}1 ", f"{prefix.lower()}1", f"{prefix}1\t"]
        return sample_value(
            [f"{prefix}{i}" for i in range(cardinality)], malformed_keys
        )

    def sample_date(*extra_formats):
        offset = rng.choice([0, 29, 30, 90, 365, 610, 641]) + rng.choice(
            [0, 1, 7, 8, 31]
        )
        sampled_date = date(2023, 1, 31) + timedelta(days=offset)
        formatted_dates = [
            sampled_date.strftime(date_format)
            for date_format in ("%Y-%m-%d", *extra_formats)
        ]
        return sample_value(
            formatted_dates, [f" {sampled_date} ", "2023-02-29", "soon"]
        )

    def sample_count(*typical_values):
        return sample_value(
            [0, *typical_values],
            [
                "+3",
                "007",
                "12.7",
                "-2.5",
                ".5",
                "1,204",
                "1e3",
                "99999999999",
                " 8 ",
                "9\t",
            ],
        )

    def sample_amount(*typical_values):
        return sample_value(
            [0, *typical_values],
            [
                "12.505",
                "-4.445",
                "7.",
                "12,50",
                "$30",
                "$ 1.5$",
                " $2",
                "99999999.995",
                "-10",
            ],
        )

    def make_order():
        sources = ["email", "Email ", "social", "SOCIAL", "paid_search", "direct"]
        return order(
            sample_key("T", 6 * size),
            "C0" if rng.random() < 0.3 else sample_key("C", 2 * size),
            sample_date(),
            sample_amount(10, 25, 50, "99.99", 250, 1500),
            sample_value(
                sources, ["unknown", "café élan", "search paid", "shopper's 2nd-guide"]
            ),
            "E0" if rng.random() < 0.3 else sample_key("E", size),
            sample_amount(0, 10, 15, 25, 50, "50.01"),
            sample_count(1, 2, 8),
        )

    def make_customer():
        return customer(
            sample_key("C", 2 * size),
            sample_date(),
            sample_count(17, 18, 24, 25, 44, 45, 64, 65, 100, 101),
            sample_value([f"S{i}" for i in range(18)], [" s1 ", "são"]),
            sample_value(
                ["High Value", "Medium Value", "At Risk", "New", "Churned"],
                ["new", " New "],
            ),
            sample_value(["TRUE", "yes", "1", "t", " Y ", "no", "0", "1.0"]),
            sample_count(1, 5),
        )

    def make_campaign():
        return campaign(
            sample_key("E", size // 2 + 1),
            sample_date("%m/%d/%Y", "%d-%m-%Y"),
            sample_value(["Digest", "Offer"], [" Digest", "春の特集"]),
            sample_count(900, 10_000, 25_000, 50_000),
            sample_count(800, 10_000, 60_000),
            sample_count(100, 900),
            sample_count(1, 150),
            sample_count(3, 4, 50),
            sample_amount(20, 500, 1000, 2000),
        )

    def make_ad():
        platform = sample_value(
            ["google_ads", "FB", "linkedin"],
            [" fb ", "linkedin ", "INSTAGRAM", "clip-loop"],
        )
        spend = sample_amount(10, 20, 30)
        revenue = sample_amount(5, 10, 20, 30, 90)
        ad_type = sample_value(["Banner", "Clip"], ["clip", " Clip"])
        return ad(
            sample_key("A", size),
            sample_date("%m-%d-%Y"),
            platform,
            spend,
            revenue,
            ad_type,
            sample_count(800),
            sample_count(1, 8),
            sample_count(2),
        )

    def make_post():
        engagement_strings = [
            "likes:12, comments:3, shares:1",
            "shares:2 dislikes:4 likes:9",
            "Likes:5",
            "likes:99999999999",
        ]
        counts = {
            name: sample_count(1, 7)
            for name in ("likes", "comments", "shares", "link_clicks")
        }
        platform = sample_value(["instagram", "LinkedIn"], ["облако чат", "pin_wall "])
        return post(
            sample_key("P", size),
            sample_date(),
            platform,
            sample_value(["Photo", "Clip"]),
            sample_count(80, 1600),
            sample_value(engagement_strings),
            **counts,
        )

    def make_send():
        hours = 24 * rng.choice(
            [0, 1, 2, 29, 30, 59, 60, 90, 91, 92, 365]
        ) + rng.choice([0, 0, 12, 23])
        sent_at = datetime(2023, 1, 31, tzinfo=timezone.utc) + timedelta(hours=hours)
        opened_at = rng.choice([None, None, None, sent_at, sent_at + timedelta(days=1)])
        customer_id = sample_key("C", size // 3)
        held_out = rng.random() < 0.25
        unsubscribed = rng.random() < 0.1
        return send(
            rng.getrandbits(60),
            customer_id,
            sent_at,
            sample_key("E", size),
            held_out,
            opened_at,
            unsubscribed,
        )

    def make_rows_with_duplicates(make_row, num_rows):
        rows = [make_row() for _ in range(num_rows)]
        return rows + rng.sample(rows, num_rows // 10)

    def make_updates(make_row):
        update_ids = rng.sample(range(10 * size), size)
        return make_rows_with_duplicates(
            lambda: delivery(update_ids.pop(), rng.choice([3, 4, 12]), make_row()), size
        )

    return {
        "orders": make_rows_with_duplicates(make_order, 8 * size),
        "customers": make_rows_with_duplicates(make_customer, 3 * size),
        "campaigns": make_rows_with_duplicates(make_campaign, 2 * size),
        "ads": make_rows_with_duplicates(make_ad, 4 * size),
        "posts": make_rows_with_duplicates(make_post, size // 2),
        "order_updates": make_updates(make_order),
        "customer_updates": make_updates(make_customer),
        "campaign_updates": make_updates(make_campaign),
        "sends": make_rows_with_duplicates(make_send, 10 * size),
    }
