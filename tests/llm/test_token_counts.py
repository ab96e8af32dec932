import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketloom.llm.queries import document_tokens, read_table
from marketloom.llm.token_counts import TokenizerFile, count_tokens
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


def get_tokenizer_path(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename)


def reference_token_counts(filename, texts):
    texts = [text or "" for text in texts]
    if filename.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(
                    model_file=str(get_tokenizer_path(filename))
                ).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(filename)))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer_on_edge_cases(spark, output_dir, name):
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r\u00a0\u0085\u1680\u2003\u2028\u205f\u3000\x1f.é😀漢",
        "the",
        "'s",
        "42",
        "<|endoftext|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 30))))
        for doc_id in range(3000)
    ] + EDGE_CASE_ROWS
    docs_df = with_clashing_columns(documents(spark, rows))
    counts = reference_token_counts(name, [row[1] for row in rows])
    expected = [
        (row[0], len((row[1] or "").encode()), count, False)
        for row, count in zip(rows, counts)
    ]
    assert Counter(
        collect_rows(
            count_tokens(
                docs_df, TokenizerFile.read(get_tokenizer_path(name)), output_dir
            )
        )
    ) == Counter(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, as_if_large, output_dir
):
    def run_with_cache(texts, filename="byte_bpe_50k.json"):
        counts_df = count_tokens(
            documents(spark, texts),
            TokenizerFile.read(get_tokenizer_path(filename)),
            output_dir,
            trim,
        )
        return [
            hit for _, hit in sorted(collect_rows(counts_df, "doc_id", "cached"))
        ], spark.read.parquet(output_dir).count()

    assert run_with_cache(["one", "one", " one ", "two"]) == ([False] * 4, 2)
    assert run_with_cache(["two", "three", "three"]) == ([True, False, False], 3)
    assert run_with_cache(["one", "three"]) == ([True, True], 3)
    assert run_with_cache(["one"], "piece_bpe_32k.model") == ([False], 4)
    assert run_with_cache([]) == ([], 4)


def test_flags_documents_over_context_limit(spark, small_dir):
    doc_ids, texts = zip(
        *collect_rows(read_table(spark, small_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (doc_id, count, count > 1024)
        for doc_id, count in zip(
            doc_ids, reference_token_counts("byte_bpe_50k.json", texts)
        )
    ]
    assert sorted(
        collect_rows(
            document_tokens(spark, small_dir), "doc_id", "n_tokens", "over_limit"
        )
    ) == sorted(expected)
