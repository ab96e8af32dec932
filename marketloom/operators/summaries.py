"""Helpers for building and post-processing report rows.

These window functions move all rows, or all rows with the same keys, to a single partition. Use them only on bounded
row counts: one per month, tier or marketing channel. For customers and free-text labels see ``operators.standings``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc_nulls_first,
    desc_nulls_last,
    inline,
    lit,
    rank,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.functions.arithmetic import percent
from marketloom.functions.columns import ColumnOrName, alias_columns


def window_aggregate(aggregate: Column, *keys: str) -> Column:
    """Apply an aggregate over a window partitioned by ``keys``, or over all rows if no keys are given."""
    return aggregate.over(Window.partitionBy(*keys))


def share_pct(value: ColumnOrName, *keys: str) -> Column:
    """Return each row's percentage of the total for its ``keys``, or of the grand total if no keys are given."""
    return percent(value, window_aggregate(F.sum(value), *keys))


def rank_desc(value: ColumnOrName, *keys: str, nulls_first: bool = True) -> Column:
    """Rank in descending order; ties share a rank (1, 1, 3)."""
    order = desc_nulls_first(value) if nulls_first else desc_nulls_last(value)
    return rank().over(Window.partitionBy(*keys).orderBy(order)).cast("long")


def build_summary_rows(
    df: DataFrame,
    columns: Sequence[str],
    metrics_by_label: Mapping[str, Sequence[ColumnOrName]],
) -> DataFrame:
    """Build one row per label in a single pass. ``columns`` names the label column, then the metric columns.

    The metrics are aggregates over ``df``, or plain expressions if ``df`` is a single row of totals.
    """
    structs = (
        struct(*alias_columns(**dict(zip(columns, (lit(label), *metrics)))))
        for label, metrics in metrics_by_label.items()
    )
    return df.select(array(*structs).alias("lines")).select(inline("lines"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, using Arrow so that no Python workers are needed."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table)
