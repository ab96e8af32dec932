"""The document schema shared by all operators, and helpers for joining their decisions back to documents.

A document has an integer ``doc_id`` and a string ``text``; both are nullable and neither has to be unique.
Operators compute decisions on narrow rows keyed by ``DOC_KEY_COLUMNS``, keeping text out of their searches and sorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from marketloom.operators.skew import fits_hash_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows that match on both columns are duplicates. Sorting by these columns orders by doc_id, nulls last.
DOC_KEY_COLUMNS = ["doc_order", "doc_hash"]
_NULL_ID_SENTINEL = 2**63 - 1

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 8 MB, unless a limit is already configured.

    Idle Python workers retain the memory of their largest batch, which starves later stages at Spark's 64 MB default.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return df


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def key_columns() -> list[Column]:
    doc_id = col("doc_id").cast("long")
    doc_hash = xxhash64(doc_id, col("text").cast("string"))
    return [
        coalesce(doc_id, lit(_NULL_ID_SENTINEL)).alias(DOC_KEY_COLUMNS[0]),
        doc_hash.alias(DOC_KEY_COLUMNS[1]),
    ]


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a narrow decisions table on ``DOC_KEY_COLUMNS``.

    Document columns are nested in the ``doc`` struct to avoid name collisions with the decision columns.
    If the table is small enough, a broadcast or shuffle hash join is used to avoid sorting the texts.
    """
    keyed_docs = docs.select(*key_columns(), struct("*").alias("doc"))
    return keyed_docs.join(
        decisions.hint("shuffle_hash") if fits_hash_join(decisions) else decisions,
        DOC_KEY_COLUMNS,
        how,
    )


def duplicate_row_number(*extra_partition_cols: str) -> Column:
    """Return a 1-based row number within each group of duplicate documents. Use after ``join_decisions``."""
    return F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS, *extra_partition_cols).orderBy(
            *DOC_KEY_COLUMNS
        )
    )


def unpack_documents(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``doc`` struct, adding ``result_cols`` and overwriting any columns with the same names."""
    doc = col("doc")
    for name, value in result_cols.items():
        doc = doc.withField(name, value)
    return df.select(doc.alias("doc")).select("doc.*")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of doc_id, text and label, selected by a hash of the ID.

    ``labels`` has the columns ``doc_id`` and ``label``. Each ID appears at most once. Null IDs and IDs without an
    unambiguous label of 0 or 1 are excluded.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible_labels = label_ranges.filter(col("label") == col("highest")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = (
        eligible_labels.select("doc_id", "label")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        examples.withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
        .drop("repeat")
    )
