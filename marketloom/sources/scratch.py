"""Intermediate tables in the shared folder.

A materialized table truncates lineage and survives executor loss. Spark also knows its size, so it is broadcast only
when small, and reads it with no known partitioning, which lets adaptive query execution split skewed join keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.files import Location, UniqueFolder
from marketloom.sources.workspace import get_shared_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a temporary table that is deleted when the application exits."""
    return _write(rows, _create_scratch_folder(rows.sparkSession), *partition_by)


class Scratch:
    """Temporary tables scoped to a ``with`` block, to limit disk usage in multi-step jobs."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, UniqueFolder] = {}
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        folder = _create_scratch_folder(rows.sparkSession)
        with _enable_shuffle_cleanup(rows.sparkSession):
            table = _write(rows, folder, compression=compression)
        self._folders[table] = folder
        return table

    def store_bucketed(self, rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Bucket ``rows`` by ``key`` so that grouping by it, or joining to an equally bucketed table, avoids a shuffle.

        Each task writes one file per bucket it has rows for, so ``rows`` should be partitioned to match the buckets.
        Bucketing metadata lives in the catalog, so the table is registered under a unique name until it is released.
        """
        spark = rows.sparkSession
        folder = _create_scratch_folder(rows.sparkSession)
        table_name = folder.name.replace("-", "_")
        writer = rows.write.bucketBy(num_buckets, key).sortBy(key)
        writer.saveAsTable(table_name, "parquet", path=folder.uri(), compression="zstd")
        table = spark.table(table_name)
        self._folders[table], self._names[table] = folder, table_name
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables to free disk space. They must not be read afterwards."""
        for table in tables:
            if table_name := self._names.pop(table, None):
                table.sparkSession.sql(f"DROP TABLE {table_name}")
            self._folders.pop(table).discard()


def _create_scratch_folder(spark: SparkSession) -> UniqueFolder:
    folder = Location(spark, get_shared_folder(spark)).new_folder("marketloom")
    folder.discard_on_exit()
    return folder


def _write(
    rows: DataFrame,
    folder: UniqueFolder,
    *partition_by: str,
    compression: str | None = None,
) -> DataFrame:
    # These tables are mostly IDs and hashes, where dictionary encoding costs time and saves no space.
    writer = rows.write.option("parquet.enable.dictionary", False)
    writer.parquet(folder.path, "append", list(partition_by), compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
