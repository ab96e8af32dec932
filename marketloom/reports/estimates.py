"""Sketch-based approximate metrics for dashboards, where exact distinct counts and quantiles are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    quarter,
    substring,
    xxhash64,
)

from marketloom.cleaning import Source, clean_tables
from marketloom.functions.arithmetic import to_dollars
from marketloom.functions.columns import alias_columns
from marketloom.functions.dates import month_label, month_start
from marketloom.reports.buyers import get_customer_measures

# 2**15 HyperLogLog registers give a standard error of 0.6%; quantiles have a relative rank error of at most 1/2,000.
_SKETCH_BITS = 15
_QUANTILE_ACCURACY = 2000


def approx_buyer_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers, within 5%, per month, quarter, year and overall. A null channel means all channels.

    One HyperLogLog sketch is built per month and channel. Every rollup is a union of those sketches.
    """
    # Hash the ids first: the sketch ignores empty strings, which are valid ids.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS)
    monthly_sketches = (
        clean_tables(spark, source)
        .dated_orders.groupBy(
            month_start("transaction_date").alias("start"), "referral_source"
        )
        .agg(*alias_columns(orders=count("*"), buyers=sketch))
    )
    month = month_label("start")
    year = substring(month, 1, 4)
    periods = array(
        month, format_string("%s-Q%d", year, quarter("start")), year, lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .withColumn("channel", explode(array("referral_source", lit(None))))
        .groupBy("period", "channel")
        .agg(
            *alias_columns(
                orders=F.sum("orders"),
                approx_buyers=hll_sketch_estimate(hll_union_agg("buyers")),
            )
        )
    )


def approx_ltv_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate buyers' lifetime value quartiles per segment and age group, as benchmarks for classifying customers."""
    quartiles = percentile_approx(
        to_dollars("revenue"), [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
    )
    return (
        get_customer_measures(clean_tables(spark, source), "revenue")
        .filter(isnotnull("revenue"))
        .groupBy("customer_segment", "age_group")
        .agg(
            *alias_columns(
                buyers=count("*"),
                ltv_p25=quartiles[0],
                ltv_p50=quartiles[1],
                ltv_p75=quartiles[2],
            )
        )
    )
