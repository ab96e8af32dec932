import random
import re
from collections import Counter

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm.decontamination import decontaminate, find_contamination
from marketloom.llm.queries import benchmark_overlap
from marketloom.llm.suffix_automaton import SuffixAutomaton
from marketloom.operators.summaries import create_dataframe
from marketloom.sql_checks import build_check_sql
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

TOKENS = st.lists(st.sampled_from("abc"), max_size=15).map("".join)


def make_benchmark(spark, items):
    return create_dataframe(spark, items, "item_id long, text string")


def normalize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(text, items):
    words = normalize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((key, normalize_words(item)) for key, item in items):
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        }
        for i in (
            i
            for i in range(len(words))
            if item and tuple(words[i : i + ngram_size]) in ngrams
        ):
            hit_positions.update(range(i, i + ngram_size))
            matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@settings(deadline=None, database=None)
@given(st.lists(TOKENS, max_size=5), TOKENS)
def test_suffix_automaton_finds_longest_matches(sequences, stream):
    match_lengths = [
        length for _, length in SuffixAutomaton(sequences).longest_matches(stream)
    ]
    corpus = " ".join(sequences)
    ends = range(1, len(stream) + 1)
    assert match_lengths == [
        max(length for length in range(end + 1) if stream[end - length : end] in corpus)
        for end in ends
    ]


@pytest.mark.parametrize("words_per_pass", [10_000, 60])
def test_matches_brute_force_in_single_and_multiple_passes(spark, words_per_pass):
    rng = random.Random(0)

    def make_text(length):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    items = [
        (item_id, make_text(rng.choice([0, 6, 8, 9, 10, 11, 25])))
        for item_id in range(20)
    ]
    items += [(20, items[1][1]), items[2], (21, None), (22, "É")]
    texts = [make_text(rng.randint(0, 60)) for _ in range(300)] + ["x É", "x é"]
    result = find_contamination(
        documents(spark, texts),
        make_benchmark(spark, items),
        words_per_pass=words_per_pass,
    )
    expected = [
        (doc_id, *brute_force(text, items)) for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(collect_rows(result, "doc_id", "n_words", "n_hit", "item_ids"))
        == expected
    )


def test_removes_spans_and_drops_heavily_contaminated_documents(spark):
    item_words = generate_text("item", 14).split()
    clean_text = "é😀 " + generate_text("own", 30)
    ten_gram = " ".join(item_words[2:12])
    nine_gram = " ".join(item_words[:9])
    benchmark = make_benchmark(
        spark, [(1, " ".join(item_words)), (2, "Why is grass green?")]
    )
    texts = [
        f"{clean_text}: {ten_gram.upper()}! {clean_text} why-is grass green",
        f"{clean_text} {nine_gram}",
        f"Q: {ten_gram}",
        f"{clean_text} why is grass",
    ]
    docs = documents(spark, texts)
    assert sorted(collect_rows(decontaminate(docs, benchmark), "doc_id", "text")) == [
        (0, f"{clean_text}: \n! {clean_text} \n"),
        (1, texts[1]),
        (3, texts[3]),
    ]
    assert collect_rows(
        decontaminate(docs.filter("doc_id = 3"), benchmark, min_coverage=0.75), "text"
    ) == [(f"{clean_text} \n",)]


@pytest.mark.parametrize("words_per_pass", [10_000, 10])
def test_span_removal_does_not_leave_new_matches(spark, words_per_pass):
    halves = [(generate_text(seed, 5), generate_text(-seed, 5)) for seed in (1, 2, 3)]
    benchmark = make_benchmark(
        spark, [(item_id, " ".join(pair)) for item_id, pair in enumerate(halves)]
    )
    clean_text = "é😀 " + generate_text("own", 40)

    def nest_items(order):
        return " ".join(
            [
                clean_text,
                *(halves[i][0] for i in order),
                *(halves[i][1] for i in reversed(order)),
                clean_text,
            ]
        )

    split_item = f"{halves[0][0]} {clean_text} {halves[0][1]}"
    rows = [
        (0, nest_items([0, 1, 2])),
        (1, nest_items([2, 1, 0])),
        (1, nest_items([2, 1, 0])),
        (2, split_item),
        (3, None),
    ]
    cleaned = decontaminate(
        documents(spark, rows), benchmark, words_per_pass=words_per_pass
    )
    expected = f"{clean_text} \n {clean_text}"
    assert sorted(collect_rows(cleaned, "doc_id", "text")) == [
        (0, expected),
        (1, expected),
        (1, expected),
        (2, split_item),
        (3, None),
    ]
    assert collect_rows(
        find_contamination(documents(spark, rows[:1]), benchmark), "n_hit", "item_ids"
    ) == [(10, ["2"])]


def test_benchmark_overlap_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.sql(f"create view {table} as from '{small_dir}/{table}.parquet'")
    expected = connection.sql(build_check_sql("benchmark_overlap")).fetchall()
    assert any(row[-1] for row in expected)
    assert sorted(collect_rows(benchmark_overlap(spark, small_dir))) == sorted(expected)


def test_handles_edge_cases_clashing_columns_and_empty_input(spark):
    longest_text = max((row[1] or "" for row in EDGE_CASE_ROWS), key=len)
    suffix = " ".join(longest_text.split()[-10:])
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    benchmark = make_benchmark(spark, [(None, suffix)])
    expected = [
        (row[0], row[1] and row[1].replace(suffix, "\n"), "mine")
        for row in EDGE_CASE_ROWS
    ]
    assert Counter(
        collect_rows(decontaminate(docs, benchmark), "doc_id", "text", "overlap")
    ) == Counter(expected)
    assert collect_rows(
        find_contamination(docs, benchmark).filter("n_hit > 0"), "n_words", "item_ids"
    ) == [(120_000, [""])]
    assert Counter(
        collect_rows(decontaminate(docs, make_benchmark(spark, [])))
    ) == Counter(collect_rows(docs))
    assert decontaminate(documents(spark, []), benchmark).collect() == []
