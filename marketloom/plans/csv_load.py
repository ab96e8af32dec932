"""Load CSV exports into the five staging tables. The output folder can then be used as a batch job's data folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from marketloom.operators.summaries import union_by_name
from marketloom.session import run_concurrently
from marketloom.sources import csv_uploads
from marketloom.sources.scratch import store
from marketloom.sources.staging import STAGING_TABLES, StagingTable, check_staging
from marketloom.sources.stored import StoredTable
from marketloom.sources.workspace import resolve_output_folder

REJECTED_FILES_TABLE = "refused_csv_exports"


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    reader = spark.read.schema("file_id bigint, target_table string, body string")
    return reader.parquet(f"{data_dir}/csv_exports.parquet")


def validate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file in ``csv_exports`` against its staging table and report any rejection reason."""
    return csv_uploads.validate(_read_uploads(spark, data_dir))


def load_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploads in ``csv_exports`` into new staging tables. Each file is either loaded in full or rejected.

    Rejected files are listed with their reason in ``refused_csv_exports``. Returns the stored records of all five
    tables, with their columns renamed by position to ``field_1`` through ``field_10``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    # Validate each file once and partition by destination, so that each load reads only its own partition.
    destination = when(col("status") == csv_uploads.OK, col("target_table")).otherwise(
        REJECTED_FILES_TABLE
    )
    validated = csv_uploads.with_status(_read_uploads(spark, data_dir))
    uploads = store(validated.withColumn("destination", destination), "destination")

    def load_table(table: StagingTable) -> DataFrame:
        valid_uploads = uploads.filter(col("destination") == table.name)
        stored_table = StoredTable(spark, output_dir, table.name).replace(
            csv_uploads.parse_records(valid_uploads, table)
        )
        fields = (
            col(name).alias(f"field_{position}")
            for position, name in enumerate(table.columns, start=1)
        )
        return stored_table.read().select(
            "file_id", lit(table.name).alias("target_table"), *fields
        )

    def write_rejected_files() -> None:
        rejected = uploads.filter(col("destination") == REJECTED_FILES_TABLE).select(
            "file_id", "target_table", "status"
        )
        StoredTable(spark, output_dir, REJECTED_FILES_TABLE).replace(rejected)

    *loaded, _ = run_concurrently(
        spark,
        [
            *(partial(load_table, table) for table in STAGING_TABLES),
            write_rejected_files,
        ],
    )
    check_staging(spark, output_dir)
    return union_by_name(loaded)


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_breaks_in_values: bool = False,
) -> DataFrame:
    """Load ``<staging table>.csv``, a file or a folder of any size, for each of the five tables.

    A record with the wrong number of fields or a value that is too long fails its table's load and leaves the stored
    table unchanged. Files are split across tasks unless ``line_breaks_in_values`` is set. Returns the row counts.
    """
    output_dir = resolve_output_folder(spark, output_dir)

    def load_table(table: StagingTable) -> DataFrame:
        df = table.read_csv(
            spark, f"{data_dir}/{table.name}.csv", line_breaks_in_values
        )
        stored_table = StoredTable(spark, output_dir, table.name).replace(df)
        return stored_table.read().agg(
            lit(table.name).alias("table_name"), count("*").alias("records")
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(load_table, table) for table in STAGING_TABLES]
        )
    )
