"""Write the clean tables in a layout optimized for lookups by customer, date, campaign, channel and label.

Each table is stored once, sorted by its low-cardinality label and then by date, so that file and page statistics
allow data skipping on both. Ids are not clustered by that sort order, so id lookups use Bloom filters.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from marketloom.cleaning import DEFAULT_AS_OF, CleaningRules, all_rules
from marketloom.functions.arithmetic import or_zero, total
from marketloom.functions.columns import alias_columns
from marketloom.operators.summaries import create_dataframe, union_by_name
from marketloom.session import run_concurrently
from marketloom.sources.layout import Layout
from marketloom.sources.staging import check_staging
from marketloom.sources.stored import StoredTable
from marketloom.sources.workspace import resolve_output_folder

LAYOUTS = {
    "clean_email_campaigns": Layout(["send_date"], ["campaign_id"]),
    "clean_paid_ads": Layout(["platform", "ad_date"]),
    "clean_social_media_organic": Layout(["platform", "post_date"]),
    "clean_customer_transactions": Layout(
        ["referral_source", "transaction_date"], ["customer_id", "campaign_reference"]
    ),
    "clean_customer_master": Layout(["customer_segment", "state"], ["customer_id"]),
}


def look_up(
    spark: SparkSession,
    output_dir: str,
    table_name: str,
    column: str,
    value: str | date,
    end_date: date | None = None,
) -> DataFrame:
    """Return rows where ``column`` equals ``value``, or is between ``value`` and ``end_date`` inclusive.

    Reads a table written by ``layout_clean_tables``.
    """
    if column not in _get_lookup_columns(table_name):
        raise ValueError(
            f"{table_name} is laid out for {', '.join(_get_lookup_columns(table_name))}, not for {column}"
        )
    predicate = (
        col(column) == value
        if end_date is None
        else col(column).between(value, end_date)
    )
    return StoredTable(spark, output_dir, table_name).read().filter(predicate)


def layout_clean_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the five clean tables in the layout used by ``look_up``, and profile each lookup column.

    Each result row holds a column's null count, distinct count and most frequent value (its largest lookup).
    Later rebuilds in the same folder preserve the layout.
    """
    check_staging(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)

    def write_and_unpivot_keys(rules: CleaningRules) -> DataFrame:
        table = StoredTable(spark, output_dir, rules.name, LAYOUTS[rules.name])
        stored = table.replace(rules.clean(rules.staging.read(spark, data_dir))).read()
        keys = stored.select(
            *(col(column).cast("string") for column in _get_lookup_columns(rules.name))
        )
        return keys.unpivot([], None, "key_column", "value").withColumn(
            "table_name", lit(rules.name)
        )

    values = union_by_name(
        run_concurrently(
            spark,
            [partial(write_and_unpivot_keys, rules) for rules in all_rules(as_of)],
        )
    )
    # Add a placeholder row with a null count per key column, so that empty tables still appear in the result.
    keys = [
        (table_name, column)
        for table_name in LAYOUTS
        for column in _get_lookup_columns(table_name)
    ]
    keys = create_dataframe(spark, keys, "table_name string, key_column string")
    counts = union_by_name([values.groupBy(*keys.columns, "value").count(), keys])
    most_frequent = F.min(
        when(isnotnull("value"), struct((-col("count")).alias("fewer"), "value"))
    )
    metrics = alias_columns(
        stored_rows=total("count"),
        null_rows=total(when(isnull("value"), col("count"))),
        distinct_values=count("value"),
        busiest_value=most_frequent["value"],
        busiest_rows=or_zero(-most_frequent["fewer"]),
    )
    return counts.groupBy(*keys.columns).agg(*metrics).orderBy(*keys.columns)


def _get_lookup_columns(table_name: str) -> list[str]:
    return [*LAYOUTS[table_name].order, *LAYOUTS[table_name].searched]
