"""Base class shared by the five cleaning jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from marketloom.operators.dedup import deduplicate_by_key
from marketloom.sources.staging import StagingTable


class CleaningRules(ABC):
    """Cleaning rules for one staging table, shared by batch, incremental, streaming and quarantine jobs.

    The rules are column expressions. They need a running JVM and are slow to build, so subclasses define
    them as cached properties.
    """

    name: str
    staging: StagingTable
    id_columns: tuple[str, ...]
    date_column: str
    # Deduplication key for raw rows. Leave empty to keep duplicates.
    duplicate_key: tuple[str, ...] = ()

    @property
    @abstractmethod
    def parsed(self) -> dict[str, Column]:
        """Parsing expression for each raw date and numeric column. Unparseable values become null."""

    @property
    @abstractmethod
    def output(self) -> list[Column]:
        """The clean table's columns, computed from rows with valid ids and already parsed dates and numbers."""

    @property
    def precedence(self) -> list[Column]:
        """Expressions that rank duplicates. The record with the highest values is kept."""
        return []

    @property
    def tie_break(self) -> list[Column]:
        """Tie-breakers that make deduplication deterministic for records of equal precedence."""
        return []

    @cached_property
    def has_ids(self) -> Column:
        return expr(" AND ".join(f"{column} IS NOT NULL" for column in self.id_columns))

    @property
    def updated_name(self) -> str:
        """Name of the stored table that holds the clean rows merged with incremental updates."""
        return f"updated_{self.name}"

    def restate(self, clean_df: DataFrame) -> DataFrame:
        """Recompute the columns of a stored clean table that depend on the as-of date."""
        return clean_df

    def origin(self, spark: SparkSession, data_dir: str) -> str:
        """Return a fingerprint that changes whenever the clean table for ``data_dir`` may have changed."""
        return self.staging.locate(spark, data_dir).fingerprint()

    def clean(self, raw_df: DataFrame) -> DataFrame:
        return self.convert(self.best_rows(raw_df))

    def identified(self, raw_df: DataFrame) -> DataFrame:
        """Drop rows with a null id and trim the id columns."""
        return raw_df.filter(self.has_ids).withColumns(
            {column: trim(column) for column in self.id_columns}
        )

    def best_rows(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows with valid ids, keeping the highest-ranked row per ``duplicate_key`` if one is set."""
        df = self.identified(raw_df)
        return (
            deduplicate_by_key(
                df, self.duplicate_key, [*self.precedence, *self.tie_break]
            )
            if self.duplicate_key
            else df
        )

    def convert(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Convert rows with valid ids to the clean schema without a shuffle, passing through the ``keep`` columns."""
        return raw_df.withColumns(self.parsed).select(*self.output, *keep)

    def unreadable(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per unparseable value: the raw row plus ``column_name`` and ``raw_value``.

        Blank values count as missing, not as parse errors.
        """
        return raw_df.select("*", inline(self._faults)).filter(isnotnull("column_name"))

    @cached_property
    def _faults(self) -> Column:
        return array(
            *(
                when(
                    (trim(column) != "") & parsed_value.isNull(),
                    struct(
                        lit(column).alias("column_name"), col(column).alias("raw_value")
                    ),
                )
                for column, parsed_value in self.parsed.items()
            )
        )
