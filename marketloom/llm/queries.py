"""Queries that run the operators with production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from marketloom.functions.columns import alias_columns
from marketloom.llm.decontamination import find_contamination
from marketloom.llm.html_extraction import extract_main_text
from marketloom.llm.language_id import identify_languages, train_language_model
from marketloom.llm.line_dedup import dedup_lines
from marketloom.llm.mixing import mix_sources
from marketloom.llm.near_dedup import near_duplicate_classes
from marketloom.llm.quality_classifier import score_quality, train_quality_model
from marketloom.llm.quality_rules import apply_rules, learn_rules
from marketloom.llm.running import with_running_totals
from marketloom.llm.secret_scan import KINDS, OPAQUE, PATTERNS, scan_secrets
from marketloom.llm.token_counts import TokenizerFile, count_tokens
from marketloom.sources.workspace import resolve_output_folder

SOURCE_WEIGHTS = [1, 2, 3]
VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
QUALITY_CUTOFF = 0.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the holdout set: a deterministic third of the documents, excluded from training and used for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col("quality").alias("label"))
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, ordered by name with nulls last."""
    sources = with_running_totals(
        docs.select("source").distinct(), [asc_nulls_last("source")], {"place": lit(1)}
    )
    weight_index = ((col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return sources.select("source", lit(SOURCE_WEIGHTS)[weight_index].alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each whole document is sampled in a corpus-sized mix, using each source at most three times."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, source_weights(docs)).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, and flag the one to keep."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length.

    The vocabulary defaults to ``VOCABULARY`` in the TOKENIZER_DIR directory. Reuse the same ``cache_dir``
    to encode only new texts; if it is omitted, each call creates an empty cache in the shared directory.
    """
    tokenizer = TokenizerFile.read(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        resolve_output_folder(spark, cache_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on the labels outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs.select("doc_id", "text"),
        train_quality_model(docs, training_labels(spark, data_dir)),
    )
    predicted = (col("score") >= QUALITY_CUTOFF).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, and count those that look live or are widely copied examples.

    Each document is treated as a repository and its source as the owner. ``spans`` lists all full matches as
    kind:start:end, and ``base_sha256`` is a digest of that list restricted to the kinds detected by fixed patterns.
    ``live_spans`` covers only the live values, excluding the names they are assigned to.
    """

    def filter_findings(field: str, value: str) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def to_full_match(finding: Column) -> Column:
        kind_rank = array_position(lit(KINDS), finding.kind)
        return struct(
            *alias_columns(
                start=finding.match_start,
                place=kind_rank,
                kind=finding.kind,
                end=finding.end,
            )
        )

    matches = sort_array(transform("findings", to_full_match))
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(
            format_spans(F.filter(matches, lambda match: match.kind != OPAQUE)), 256
        ).alias("base_sha256"),
        format_spans(matches).alias("spans"),
        *(
            size(filter_findings("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate around and within it."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_blocks", "n_repeated")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and compute a digest of the matching item ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents to keep: those that pass the length and repetition checks and violate no learned rule."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = apply_rules(docs, learn_rules(docs, training_labels(spark, data_dir)))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    is_kept = ~base_failed & col("broken_rule").isNull()
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "broken_rule",
    )
