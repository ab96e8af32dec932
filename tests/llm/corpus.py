"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from marketloom.operators.summaries import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = """doc doc_order doc_hash row size kept lines blank number score label overlap spans n_words sketch
    bag repeat weight target epoch position digest found findings blocks host group draw place _group _range""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocabulary=50_000):
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark, texts, partitions=3):
    """Create a DataFrame with one document per text or per tuple of leading column values."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    rows_with_defaults = [
        (*row, *("en", "web", len(row[1] or ""))[len(row) - 2 :]) for row in rows
    ]
    return create_dataframe(spark, rows_with_defaults, DOCUMENT_SCHEMA).repartition(
        partitions
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' as {name}" for name in CLASHING_NAMES))


# Covers nulls in every column; empty, blank and very long texts; two texts sharing an ID; and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None, None, None, None),
    (9002, "", "en", "web", 0),
    (9003, " \t\r\n\x0b\x0c ", "en", None, 7),
    (None, generate_text("no id", 30), "en", "web", None),
    (None, None, "en", "web", None),
    (9004, generate_text("twice", 30), "en", "web", 1),
    (9004, generate_text("twice", 30), "en", "web", 1),
    (9005, generate_text("one id", 20), "en", "web", 1),
    (9005, generate_text("two texts", 20), "en", "news", 1),
    (9006, generate_text("one long line", 120_000, 10**7), "en", "books", 1),
    (9007, "Ünï\u00a0cödé 😀\u2003漢字 \x00 K\u212a İ", "en", "web", 1),
]
