"""Data marts for dashboards and targeting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.cleaning import DEFAULT_AS_OF, Source
from marketloom.reports.channels import daily_channel_totals
from marketloom.reports.customers import customer_values
from marketloom.sources.stored import StoredTable
from marketloom.sources.workspace import resolve_output_folder


def daily_channel_performance(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of reach, spend, revenue and trailing return per day and channel."""
    table = StoredTable(
        spark, resolve_output_folder(spark, output_dir), "daily_channel_performance"
    )
    return table.replace(daily_channel_totals(spark, source)).read()


def customer_value_table(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite the table of each customer's value, rank, channels, discount dependency and status."""
    table = StoredTable(
        spark, resolve_output_folder(spark, output_dir), "customer_value_table"
    )
    return table.replace(customer_values(spark, source, as_of)).read()
