import random
from collections import Counter
from fractions import Fraction

import pytest

from marketloom.llm import line_dedup, set_filters
from marketloom.llm.line_dedup import dedup_lines
from marketloom.operators.summaries import create_dataframe
from marketloom.sources.scratch import store
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def brute_force(texts, threshold):
    seen, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            words = set(split_words(line))
            overlaps = (
                (len(words & other), len(words) + len(other)) for other in seen if words
            )
            if not any(
                overlap * threshold.denominator
                >= (total - overlap) * threshold.numerator
                for overlap, total in overlaps
            ):
                retained_lines.append(line)
            seen.append(words)
        results.append("\n".join(retained_lines))
    return results


def generate_edited_lines(seed):
    """Generate texts of variable-length lines from a skewed vocabulary, with chained edits straddling any threshold."""
    rng = random.Random(seed)
    lines = []
    for _ in range(1500):
        if lines and rng.random() < 0.75:
            words = rng.choice(lines).split()
            deletion_rate = rng.random() * 0.25
            words = [word for word in words if rng.random() > deletion_rate]
            words += [
                f"w{int(rng.paretovariate(0.3))}"
                for _ in range(round(len(words) * rng.random() * 0.25))
            ]
        else:
            words = [
                f"w{int(rng.paretovariate(0.3))}"
                for _ in range(rng.choice([0, 1, 4, 5, 9, 14, 30, 90, 400]))
            ]
        lines.append(
            rng.choice([" ", " ", "\t", "  "]).join(rng.sample(words, len(words)))
        )
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]


@pytest.mark.parametrize("threshold", ["0.8", "0.55", "1"])
def test_dedup_lines_matches_brute_force(spark, as_if_large, monkeypatch, threshold):
    monkeypatch.setattr(line_dedup, "_PART_LINES", 3)
    texts = generate_edited_lines(threshold)
    result = sorted(
        collect_rows(
            dedup_lines(documents(spark, texts), float(threshold)), "doc_id", "text"
        )
    )
    assert [text for _, text in result] == brute_force(texts, Fraction(threshold))


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(11, 20)])
def test_candidate_filters_keep_worst_case_borderline_pairs(spark, threshold):
    pair_sizes = [
        (overlap, int(overlap / threshold) - overlap)
        for overlap in (*range(1, 130), 400)
    ]
    pairs = [
        (overlap, diff_size, left_only)
        for overlap, diff_size in pair_sizes
        for left_only in {0, diff_size // 3, diff_size // 2}
    ]
    lines = []
    for bucket, (overlap, diff_size, left_only) in enumerate(pairs):
        # Words in a bucket tie on frequency, so they sort by code. Each differing word splits another prefix pair.
        for diff_indices in (range(left_only), range(left_only, diff_size)):
            positions = [2 * i for i in range(overlap)] + [
                2 * i + 1 for i in diff_indices
            ]
            lines.append(
                (
                    len(lines),
                    len(positions),
                    [
                        bucket + position * set_filters._RARITY_BUCKETS
                        for position in positions
                    ],
                )
            )
    lines_df = store(
        create_dataframe(spark, lines, "line long, size int, codes array<int>")
    )
    assert set_filters.find_candidate_lines(lines_df, threshold).count() == len(lines)


def test_keeps_first_occurrence_of_frequent_line_and_its_variants(spark):
    common_words = generate_text("common", 40).split()
    variants = [
        " ".join([*common_words[: n % 40], f"edit{n}", *common_words[n % 40 + 1 :]])
        for n in range(600)
    ]
    texts = [
        f"{variant}\nSubscribe now\n{generate_text(doc_id, 12)}"
        for doc_id, variant in enumerate(variants)
    ]
    result = sorted(
        collect_rows(
            dedup_lines(documents(spark, texts)),
            "doc_id",
            "text",
            "n_lines",
            "n_removed",
        )
    )
    assert result == [(0, texts[0], 3, 0)] + [
        (doc_id, generate_text(doc_id, 12), 3, 2) for doc_id in range(1, 600)
    ]


def test_splits_words_on_ascii_whitespace_only(spark):
    texts = [
        separator.join("abcde")
        for separator in (" ", "\t", "\v", "\f", "\r", "  ", " \t", "\u00a0", "\x1c")
    ]
    result = sorted(
        collect_rows(dedup_lines(documents(spark, texts)), "doc_id", "n_removed")
    )
    assert [n_removed for _, n_removed in result] == [0, 1, 1, 1, 1, 1, 1, 0, 0]


def test_handles_edge_cases_and_clashing_columns(spark):
    longest_text = max((row[1] or "" for row in EDGE_CASE_ROWS), key=len)
    extra_rows = [
        (1, "a b c d\n\n \nd c b a e\na b c\n"),
        (9999, f"{longest_text} more\nown"),
        (None, "a b c"),
    ]
    result = dedup_lines(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    )
    expected = [row[:2] for row in EDGE_CASE_ROWS] + [
        (1, "a b c d\n\n \na b c\n"),
        (9999, "own"),
        (None, ""),
    ]
    expected = Counter((*row, "mine", "mine") for row in expected)
    assert Counter(collect_rows(result, "doc_id", "text", "kept", "lines")) == expected


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        dedup_lines(documents(spark, []), 0.5)


def test_long_line_groups_are_neighbours_only_with_multiple_shared_signatures(spark):
    signatures_by_anchor = {1: [1, 10, 11, 12], 2: [2, 10, 21, 22], 3: [3, 10, 11, 12]}
    rows = [
        (anchor, 200, 0, signatures)
        for anchor, signatures in signatures_by_anchor.items()
        for _ in range(2)
    ]
    rows.append((4, 200, 0, [4, 11, 21]))
    candidates = create_dataframe(
        spark, rows, "anchor long, size long, bitmap long, signatures array<long>"
    )
    neighbours = collect_rows(
        set_filters.find_neighbour_anchors(candidates, Fraction(4, 5))
    )
    assert sorted(neighbours) == [(1, 1), (1, 3), (2, 2), (3, 1), (3, 3)]


def test_line_is_not_routed_to_neighbours_of_other_group_members(spark):
    lines = [
        (1, [1, 10, 11, 12]),
        (1, [1, 20, 21, 22]),
        (2, [2, 10, 11, 12]),
        (3, [3, 20, 21, 22]),
    ]
    rows = [
        (line_id, anchor, 200, 0, signatures)
        for line_id, (anchor, signatures) in enumerate(lines)
    ]
    candidates = create_dataframe(
        spark,
        rows,
        "line long, anchor long, size long, bitmap long, signatures array<long>",
    )
    routes = set_filters.find_neighbour_anchors(
        candidates, Fraction(4, 5), set_filters.aggregate_signature_cells(candidates)
    )
    assert sorted(collect_rows(routes, "line", "other")) == [
        (0, 2),
        (1, 3),
        (2, 1),
        (3, 1),
    ]


def test_multi_pass_verification_finds_every_match(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_LEAST_VISIT_WORDS", 1)
    monkeypatch.setattr(line_dedup, "_PART_LINES", 3)
    texts = generate_edited_lines("passes")
    result = sorted(
        collect_rows(dedup_lines(documents(spark, texts)), "doc_id", "text")
    )
    assert [text for _, text in result] == brute_force(texts, Fraction(4, 5))
