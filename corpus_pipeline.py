"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels and the benchmark.
All stages read and return only ``DOCUMENT_COLUMNS`` and drop any other column; the last stage adds two columns.
Every column is nullable, texts are never truncated for processing, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from marketloom.llm.decontamination import decontaminate
from marketloom.llm.line_dedup import dedup_lines
from marketloom.llm.mixing import mix_sources
from marketloom.llm.near_dedup import drop_near_duplicates
from marketloom.llm.quality_classifier import score_quality, train_quality_model
from marketloom.llm.queries import (
    QUALITY_CUTOFF,
    read_table,
    source_weights,
    training_labels,
)
from marketloom.session import build_session
from marketloom.sources.workspace import resolve_output_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are scored like any other. Duplicate rows are either all kept or all dropped.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    scored_df = score_quality(docs.select(*DOCUMENT_COLUMNS), model)
    return scored_df.filter(col("score") >= QUALITY_CUTOFF).select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents whose lines were all removed.

    Texts with no words are unchanged. Rows with the same id and text are deduplicated in the next stage.
    """
    deduped_df = dedup_lines(_with_byte_length(docs))
    return _refresh_char_counts(
        deduped_df.filter((col("n_removed") == 0) | (col("n_removed") < col("n_lines")))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates, including identical rows: the lowest id, nulls last.

    Null and empty texts are not considered duplicates of each other.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents that consist mostly of them.

    Null and empty texts are kept, and duplicate rows are treated identically.
    """
    return _refresh_char_counts(
        decontaminate(_with_byte_length(docs), read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row each time a document is sampled, with its ``epoch`` and its ``position`` in training order.

    Null and empty texts are never sampled, a null source is weighted like any other, and duplicates count separately.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(docs, source_weights(docs)).documents()


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is written as Parquet under its name in ``output_dir`` (by default a new subdirectory of the
    shared directory) and read back as the next stage's input. Existing output is never overwritten.
    """
    output_path = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs


def _with_byte_length(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS, octet_length("text").alias("bytes_before"))


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for rows whose text a stage has shortened."""
    is_shortened = octet_length("text") != col("bytes_before")
    n_chars = when(is_shortened, length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="where the result of each stage is written")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
