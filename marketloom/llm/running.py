"""Distributed running totals that avoid moving an entire group into a single window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
)

from marketloom.functions.columns import ColumnOrName
from marketloom.sources.scratch import store


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
    group_col: str | None = None,
) -> DataFrame:
    """Add a running sum of each of ``totals``, including the current row, either globally or per ``group_col``.

    Rows are range-partitioned on ``order_by``, which must have no ties between distinct rows. Each partition is summed
    in its own task, then offset by the preceding totals from a lookup table with at most one row per partition.
    """
    df = df.withColumn("_group", struct(col(group_col) if group_col else lit(0)))
    partitioned = store(
        df.repartitionByRange("_group", *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *(
            F.sum(F.sum(value)).over(preceding_window).alias(name)
            for name, value in totals.items()
        )
    )
    offsets = partitioned.groupBy("_group", "_range").agg(
        preceding_totals.alias("_carried"),
        count("_range").over(preceding_window).alias("_earlier"),
    )
    # Only the first group in a partition can have started in an earlier one, so the broadcast stays small.
    offsets = broadcast(offsets.filter(col("_earlier") > 0))

    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(value).over(running_window)
        + coalesce(col("_carried")[name], lit(0))
        for name, value in totals.items()
    }
    with_totals = partitioned.join(offsets, ["_group", "_range"], "left").withColumns(
        running_totals
    )
    return with_totals.drop("_group", "_range", "_carried", "_earlier")
