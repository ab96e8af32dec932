"""Streaming jobs for incoming campaign reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct, when

from marketloom.cleaning import CAMPAIGNS
from marketloom.functions.arithmetic import percent, total
from marketloom.functions.columns import alias_columns
from marketloom.functions.dates import day_range_window
from marketloom.reports.fatigue import HIGH_RISK_PCT, PRESSURE_DAYS
from marketloom.sources.layout import Layout
from marketloom.sources.stored import StoredTable
from marketloom.sources.workspace import resolve_output_folder
from marketloom.streaming.runner import cached, run_stream


def _aggregate_daily_totals(campaigns: DataFrame) -> DataFrame:
    """Aggregate delivered campaigns by send date. Dates with none still get a row, to overwrite stale totals."""
    is_delivered = col("delivered") > 0
    sums = {
        name: total(when(is_delivered, col(name)))
        for name in ("delivered", "unsubscribes")
    }
    return campaigns.groupBy("send_date").agg(
        *alias_columns(campaigns=count_if(is_delivered), **sums)
    )


def _compute_rolling_email_metrics(daily_totals: DataFrame) -> DataFrame:
    """For each day with delivered campaigns, compute volume and unsubscribe rate over that day and the previous 30."""
    active_days = daily_totals.filter("campaigns > 0")
    window = day_range_window("send_date", -PRESSURE_DAYS, 0)
    sums = {
        f"{name}_30d": F.sum(name).over(window)
        for name in ("campaigns", "delivered", "unsubscribes")
    }
    rate = percent(sums["unsubscribes_30d"], sums["delivered_30d"])
    metrics = alias_columns(
        **sums, unsubscribe_rate_pct=rate, high_risk=rate > HIGH_RISK_PCT
    )
    return active_days.select("send_date", "campaigns", *metrics)


def stream_email_pressure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Maintain ``email_pressure``: rolling 30-day campaign volume and unsubscribe rate for each send date.

    A late-arriving duplicate can supersede a report that was already counted, so the streaming state holds the
    highest-precedence version of each report. These are stored by date in ``current_campaign_reports``. Each batch
    recomputes only the affected dates in ``campaign_day_totals``, and the 30-day window runs over those totals.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = StoredTable(spark, output_dir, "email_pressure")
    reports = StoredTable(
        spark, output_dir, "current_campaign_reports", Layout(order=["send_date"])
    )
    daily_totals = StoredTable(spark, output_dir, "campaign_day_totals")
    raw = CAMPAIGNS.identified(
        CAMPAIGNS.staging.read_stream(spark, data_dir, files_per_batch)
    )
    deduplicated = raw.groupBy(struct(*CAMPAIGNS.duplicate_key).alias("report")).agg(
        max_by(
            struct(*raw.columns), struct(*CAMPAIGNS.precedence, *CAMPAIGNS.tie_break)
        ).alias("best")
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            CAMPAIGNS.convert(batch_df.select("best.*", "report"), keep=["report"])
        ) as cleaned:
            reports.upsert(cleaned, ["send_date", "report"])
            affected_dates = [
                day
                for (day,) in cleaned.select("send_date").dropna().distinct().collect()
            ]
        daily_totals.upsert(
            _aggregate_daily_totals(
                reports.read().filter(col("send_date").isin(affected_dates))
            ),
            ["send_date"],
        )
        table.replace(_compute_rolling_email_metrics(daily_totals.read()))

    run_stream(deduplicated, table, write_batch, keep_running)
    return table.read()
