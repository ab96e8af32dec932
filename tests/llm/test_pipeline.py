import random
from collections import Counter

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, remove_repeated_lines, run
from marketloom.llm.queries import read_table
from marketloom.operators.summaries import create_dataframe
from tests.compare import collect_rows
from tests.events import shuffle_rows_per_stage, task_metrics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text("item", 20)
CLEAN_DOCS = {
    doc_id: f"{generate_text(doc_id, 60)}\n{generate_text(-doc_id, 60)}"
    for doc_id in range(1, 61)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 50).replace(" ", " $$$ ") for doc_id in range(61, 91)
}
INJECTED_DOCS = {
    101: CLEAN_DOCS[1],
    102: f"{generate_text(102, 60)}\n{generate_text(2, 60)} and more",
    103: "\n".join(
        " ".join(CLEAN_DOCS[3].split()[start : start + 17])
        for start in range(0, 120, 17)
    ),
    104: f"{generate_text(104, 60)} {BENCHMARK_ITEM}",
}


def write_pipeline_inputs(spark, input_dir, rows):
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in (*CLEAN_DOCS, *LOW_QUALITY_DOCS)
    ]
    create_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    create_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}")
        for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ]
    return write_pipeline_inputs(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_removes_only_its_injected_defects(spark, data_dir, output_dir):
    mixed_df = run(spark, data_dir, output_dir)
    stage_dfs = [spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES[:-1]]
    for df in stage_dfs:
        assert (
            df.columns == DOCUMENT_COLUMNS
            and df.filter("n_chars != length(text)").isEmpty()
        )
    quality_filtered, line_deduped, near_deduped, decontaminated = (
        dict(collect_rows(df, "doc_id", "text")) for df in stage_dfs
    )
    assert quality_filtered == CLEAN_DOCS | INJECTED_DOCS
    assert line_deduped == CLEAN_DOCS | {
        102: generate_text(102, 60),
        103: INJECTED_DOCS[103],
        104: INJECTED_DOCS[104],
    }
    assert near_deduped == CLEAN_DOCS | {
        102: generate_text(102, 60),
        104: INJECTED_DOCS[104],
    }
    assert decontaminated == CLEAN_DOCS | {
        102: generate_text(102, 60),
        104: f"{generate_text(104, 60)} \n",
    }

    assert mixed_df.columns == [*DOCUMENT_COLUMNS, "epoch", "position"]
    assert set(collect_rows(mixed_df, "doc_id", "text")) <= set(decontaminated.items())
    source_counts = Counter(source for (source,) in collect_rows(mixed_df, "source"))
    assert source_counts == pytest.approx(
        {"source0": 10, "source1": 20, "source2": 31}, abs=2
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_each_stage_handles_edge_cases_and_clashing_columns(
    spark, data_dir, name, stage
):
    result = stage(
        spark, with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), data_dir
    )
    assert result.dtypes[:5] == read_table(spark, data_dir, "documents").dtypes[:5]
    rows = Counter(collect_rows(result, *DOCUMENT_COLUMNS))
    expected = {
        "line_dedup": EDGE_CASE_ROWS,
        "near_dedup": set(EDGE_CASE_ROWS),
        "decontamination": EDGE_CASE_ROWS,
    }
    assert (
        rows == Counter(expected[name])
        if name in expected
        else rows and rows.keys() <= set(EDGE_CASE_ROWS)
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert run(spark, write_pipeline_inputs(spark, tmp_path, [])).count() == 0


def test_line_dedup_does_not_shuffle_all_prefix_words_in_one_stage(spark, as_if_large):
    texts = [
        " ".join(
            f"w{word_id}" for word_id in random.Random(seed).sample(range(300), 50)
        )
        for seed in range(400)
    ]
    with task_metrics(spark) as tasks:
        deduplicated = remove_repeated_lines(
            spark, documents(spark, texts), ""
        ).collect()
    assert sorted(row.text for row in deduplicated) == sorted(texts)
    num_prefix_words = 21 * len(texts)
    assert max(shuffle_rows_per_stage(tasks)) < num_prefix_words / 2


def test_line_dedup_avoids_pairwise_shuffle_for_shared_passage(spark, as_if_large):
    passage = generate_text("passage", 95, 10**7)
    originals = [f"{generate_text(seed, 25, 10**7)} {passage}" for seed in range(800)]
    texts = originals + [f"{text} edit{i}" for i, text in enumerate(originals)]
    with task_metrics(spark) as tasks:
        deduplicated = remove_repeated_lines(
            spark, documents(spark, texts), ""
        ).collect()
    assert sorted(row.text for row in deduplicated) == sorted(originals)
    assert max(shuffle_rows_per_stage(tasks)) < sum(len(text.split()) for text in texts)
