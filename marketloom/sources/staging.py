"""The five raw staging tables. All columns are strings, so malformed values never cause an export to be rejected."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, raise_error, when
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketloom.sources.files import Location
from marketloom.sources.stored import StoredTable

# Maximum length of an uploaded value in characters: the default and per-column overrides.
DEFAULT_WIDTH = 50
WIDTHS = {
    "campaign_name": 100,
    "engagement_string": 200,
    "state": 10,
    "email_opt_in": 20,
}

# Metadata columns that precede the staging columns in incremental updates.
DELIVERY_FIELDS = (
    StructField("update_id", LongType()),
    StructField("loaded_at", TimestampType()),
)


class SchemaError(ValueError):
    """A staging table is missing or does not match its declared schema."""


@dataclass(frozen=True)
class StagingTable:
    """A raw table in a data folder: either ``<name>.parquet`` (a file or folder) or the output of a CSV load."""

    name: str
    columns: tuple[str, ...]
    # Name of the table that holds its incremental updates, if any.
    deliveries: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column, StringType()) for column in self.columns]
        )

    @property
    def widths(self) -> list[int]:
        return [WIDTHS.get(column, DEFAULT_WIDTH) for column in self.columns]

    def locate(self, spark: SparkSession, data_dir: str) -> Location:
        parquet_location = Location(spark, f"{data_dir}/{self.name}.parquet")
        if parquet_location.exists():
            return parquet_location
        stored_table = StoredTable(spark, data_dir, self.name)
        if stored_table.exists():
            return stored_table.only_folder()
        raise SchemaError(f"{self.name} is missing from {data_dir}")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.locate(spark, data_dir).path)

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream. Files must not be modified once added."""
        path = self.locate(spark, data_dir).path
        if not path.endswith(".parquet"):
            raise SchemaError(
                f"each CSV load replaces {self.name}, so a stream would count its rows again"
            )
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source only accepts a single file through a glob, so use one that matches just this table.
        parent, _, basename = path.rpartition("/")
        return reader.parquet(f"{parent}/{{{basename}}}")

    def read_csv(
        self, spark: SparkSession, path: str, multiline: bool = False
    ) -> DataFrame:
        """Read CSV files with a header, failing on a wrong field count or a value that exceeds its column width."""
        # A non-empty null marker lets Spark distinguish a quoted "" from a missing value.
        df = spark.read.csv(
            path,
            self.schema,
            header=True,
            escape='"',
            nullValue="\0",
            multiLine=multiline,
            mode="FAILFAST",
        )

        def enforce_width(name: str, width: int) -> Column:
            length_error = raise_error(
                f"a value of {self.name}.{name} has more than {width} characters"
            )
            return (
                when(length(name) > width, length_error)
                .otherwise(col(name))
                .alias(name)
            )

        return df.select(*map(enforce_width, self.columns, self.widths))

    def locate_deliveries(self, spark: SparkSession, data_dir: str) -> Location:
        return Location(spark, f"{data_dir}/{self.deliveries}.parquet")

    def read_deliveries(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table's incremental updates: ``update_id`` and ``loaded_at``, followed by the staging columns."""
        reader = spark.read.schema(StructType([*DELIVERY_FIELDS, *self.schema]))
        return reader.parquet(self.locate_deliveries(spark, data_dir).path)

    def problems(self, spark: SparkSession, data_dir: str) -> list[str]:
        try:
            actual_types = dict(
                spark.read.parquet(self.locate(spark, data_dir).path).dtypes
            )
        except SchemaError:
            return [f"{self.name} is missing"]
        return [
            f"{self.name}.{column} is {actual_types.get(column, 'missing')}, expected string"
            for column in self.columns
            if actual_types.get(column) != "string"
        ]


STAGING_CAMPAIGNS = StagingTable(
    "staging_email_campaigns",
    tuple(
        "campaign_id campaign_name send_date emails_sent delivered opens clicks unsubscribes cost".split()
    ),
    "email_campaign_updates",
)
STAGING_ADS = StagingTable(
    "staging_paid_ads",
    tuple(
        "ad_id date platform ad_type impressions clicks spend revenue conversions".split()
    ),
)
STAGING_POSTS = StagingTable(
    "staging_social_media_organic",
    tuple(
        "post_id post_date platform post_type impressions engagement_string likes comments shares link_clicks".split()
    ),
)
STAGING_ORDERS = StagingTable(
    "staging_customer_transactions",
    tuple(
        "transaction_id customer_id transaction_date order_value items_purchased referral_source "
        "campaign_reference discount_applied".split()
    ),
    "transaction_updates",
)
STAGING_CUSTOMERS = StagingTable(
    "staging_customer_master",
    tuple(
        "customer_id signup_date age state customer_segment email_opt_in lifetime_orders".split()
    ),
    "customer_master_updates",
)
STAGING_TABLES = (
    STAGING_CAMPAIGNS,
    STAGING_ADS,
    STAGING_POSTS,
    STAGING_ORDERS,
    STAGING_CUSTOMERS,
)


def check_staging(
    spark: SparkSession, data_dir: str, tables: Iterable[StagingTable] = STAGING_TABLES
) -> None:
    """Validate schemas, raising one :class:`SchemaError` listing all missing tables and missing or mistyped columns."""
    errors = [error for table in tables for error in table.problems(spark, data_dir)]
    if errors:
        raise SchemaError(f"in {data_dir}: " + "; ".join(errors))
