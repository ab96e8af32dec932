"""The email send log: one row per email scheduled for a customer, whether sent or held out as a control."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, trim

from marketloom.functions.dates import utc_day

COLUMNS = (
    "send_id bigint, campaign_id string, customer_id string, sent_at timestamp, held_out boolean, "
    "opened_at timestamp, unsubscribed boolean"
)


def read_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct ``email_recipients`` rows with a non-null customer ID, trim the IDs and add the UTC ``day``."""
    df = spark.read.schema(COLUMNS).parquet(f"{data_dir}/email_recipients.parquet")
    trimmed_ids = {name: trim(name) for name in ("campaign_id", "customer_id")}
    return (
        df.filter(isnotnull("customer_id"))
        .distinct()
        .withColumns({**trimmed_ids, "day": utc_day("sent_at")})
    )
