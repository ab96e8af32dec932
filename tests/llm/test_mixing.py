import random
import re
from collections import Counter

import pytest

from marketloom.llm.mixing import mix_sources
from marketloom.llm.queries import source_mix, source_weights
from marketloom.operators.summaries import create_dataframe
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

WEIGHTS = {"B": 1, "a": 2, "hot": 3, "tiny": 1, "é": 2, None: 3}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 500
        + ["a"] * 150
        + ["B"] * 150
        + [None] * 80
        + ["é"] * 45
        + ["tiny"] * 2
    )
    return [
        (doc_id, generate_text(doc_id, rng.randint(0, 20)), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def redistribute_budget(sizes, weights, budget):
    targets = {}
    while remaining_sources := sizes.keys() - targets.keys():
        words_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_targets = {
            key: 3 * sizes[key]
            for key in remaining_sources
            if words_per_weight * weights[key] > 3 * sizes[key]
        }
        targets |= capped_targets or {
            source: words_per_weight * weights[source] for source in remaining_sources
        }
    return targets


def test_sources_approximate_redistributed_targets_throughout_mix(
    spark, as_if_large, rows
):
    docs = documents(spark, rows)
    assert dict(collect_rows(source_weights(docs))) == WEIGHTS
    mix = mix_sources(docs, source_weights(docs))
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistribute_budget(sizes, WEIGHTS, sizes.total())
    assert sum(targets[source] == 3 * sizes[source] for source in sizes) >= 2

    usage = mix.usage().collect()
    assert sorted((row.doc_id, row.size) for row in usage) == [
        (row[0], len(split_words(row[1]))) for row in rows
    ]
    for row in usage:
        sampled_words[row.source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= 3
    assert sampled_words == pytest.approx(targets, abs=40)
    assert sizes.total() - 20 < sampled_words.total() <= sizes.total()

    mixed_rows = sorted(
        collect_rows(mix.documents(), "position", "source", "text", "doc_id")
    )
    assert [row[0] for row in mixed_rows] == list(range(len(mixed_rows)))
    assert Counter(row[3] for row in mixed_rows) == {
        row.doc_id: row.copies for row in usage if row.copies
    }
    prefix_words = Counter()
    for _, source, text, _ in mixed_rows[: len(mixed_rows) // 3]:
        prefix_words[source] += len(split_words(text))
    fraction = prefix_words.total() / sizes.total()
    assert prefix_words == pytest.approx(
        {source: fraction * target for source, target in targets.items()}, abs=40
    )


def test_shortfall_from_oversized_document_is_not_redistributed(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10), "en", "short") for doc_id in range(100)
    ] + [(100, generate_text(0, 5000), "en", "long")]
    weights = create_dataframe(
        spark, [("short", 1), ("long", 1)], "source string, weight int"
    )
    usage = mix_sources(documents(spark, rows), weights, budget=1000).usage()
    assert dict(collect_rows(usage.groupBy("source").sum("taken"))) == {
        "short": 500,
        "long": 0,
    }


def test_truncating_documents_meets_targets_and_budget_exactly(spark):
    long_text = generate_text(0, 50_000)
    docs = documents(
        spark, [(1, " a\tb\n c ", "en", "short"), (2, long_text, "en", "long")]
    )
    weights = create_dataframe(
        spark, [("short", 5), ("long", 30_000)], "source string, weight int"
    )
    mix = mix_sources(docs, weights, budget=30_005, to_the_word=True)
    assert sorted(collect_rows(mix.usage(), "doc_id", "taken", "copies")) == [
        (1, 5, 2),
        (2, 30_000, 1),
    ]
    expected = [
        (1, 0, " a\tb\n c "),
        (1, 1, " a\tb"),
        (2, 0, " ".join(long_text.split()[:30_000])),
    ]
    assert sorted(collect_rows(mix.documents(), "doc_id", "epoch", "text")) == expected


def test_source_mix_query_samples_whole_documents(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    usage = source_mix(spark, str(tmp_path)).collect()
    assert len(usage) == len(rows) and any(row.copies for row in usage)
    assert [row.taken for row in usage] == [row.copies * row.size for row in usage]


def test_sample_depends_on_seed_not_row_order_or_partitioning(spark, rows):
    weights = create_dataframe(
        spark,
        [("hot", 1.0), ("a", 0.0), ("absent", 5.0)],
        "source string, weight double",
    )

    def collect_sample(docs, seed):
        return set(
            collect_rows(
                mix_sources(docs, weights, 500, seed=seed).usage().where("copies > 0"),
                "doc_id",
                "source",
            )
        )

    baseline = collect_sample(documents(spark, rows), 0)
    assert {source for _, source in baseline} == {"hot"}
    assert (
        baseline
        == collect_sample(documents(spark, rows[::-1], partitions=7), 0)
        != collect_sample(documents(spark, rows), 1)
    )


def test_handles_edge_cases_and_clashing_columns(spark, capsys):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    mix = mix_sources(docs, source_weights(docs), budget=10**9)
    sizes = [(row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS]
    assert Counter(collect_rows(mix.usage(), "doc_id", "taken")) == Counter(
        (doc_id, 3 * size) for doc_id, size in sizes
    )
    mixed_rows = collect_rows(mix.documents(), "doc_id", "size", "target")
    assert Counter(mixed_rows) == Counter(
        [(doc_id, "mine", "mine") for doc_id, size in sizes if size] * 3
    )
    mix.documents().explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    mix = mix_sources(docs, source_weights(docs))
    assert mix.usage().count() == mix.documents().count() == 0
