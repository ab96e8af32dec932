import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from marketloom.llm.components import connected_components, compute_spanning_edges
from marketloom.llm.documents import sample_labelled_documents
from marketloom.llm.packed import NOT_SPACE, PackedTexts, slice_by_size
from marketloom.llm.running import with_running_totals
from marketloom.operators.summaries import create_dataframe
from marketloom.sources.scratch import Scratch
from tests.compare import collect_rows
from tests.llm.corpus import documents, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\0é \n", max_size=40), min_size=1, max_size=8))
def test_word_hashes_match_iff_words_are_equal(texts):
    packed_texts = PackedTexts(pa.array(texts, pa.string()))
    starts, ends = packed_texts.runs(NOT_SPACE)
    words = [word for text in texts for word in split_words(text)]
    hashes = packed_texts.hashes(starts, ends).tolist()
    assert packed_texts.per_text(starts).tolist() == [
        len(split_words(text)) for text in texts
    ]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_slices_cover_every_row_once():
    assert list(slice_by_size(np.array([4, 4, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(slice_by_size(np.array([], int), 10)) == []


@pytest.mark.parametrize("within", [None, "key"])
def test_running_totals_accumulate_across_range_partitions(spark, as_if_large, within):
    rows = [
        (None if step % 3 else str(step % 7), step, step % 11) for step in range(600)
    ]
    df = create_dataframe(spark, rows, "key string, step int, value long").repartition(
        4
    )
    expected = []
    for key in {row[0] for row in rows} if within else [None]:
        group = [row for row in rows if not within or row[0] == key]
        expected += [
            (*row, total)
            for row, total in zip(group, accumulate(row[2] for row in group))
        ]
    result = with_running_totals(df, ["step"], {"total": col("value")}, within)
    assert Counter(collect_rows(result)) == Counter(expected)


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    with Scratch() as scratch:
        roots = collect_rows(
            connected_components(
                create_dataframe(spark, edges, "a long, b long"), scratch
            )
        )
    assert sorted(roots) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 200), 500)
    ]
    assert list(zip(*compute_spanning_edges(*np.array(edges).T))) == sorted(roots)


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(InterruptedError), Scratch() as scratch:
        [file_uri] = scratch.store(spark.range(1, numPartitions=1)).inputFiles()
        assert Path(file_uri.removeprefix("file:")).exists()
        raise InterruptedError
    assert not Path(file_uri.removeprefix("file:")).exists()


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in (*range(20), 3, None)])
    labels = [(doc_id, doc_id % 2) for doc_id in range(2, 40)] + [
        (0, None),
        (1, 7),
        (2, 1),
        (None, 1),
    ]
    labels = create_dataframe(spark, labels, "doc_id long, label int")
    assert sorted(
        collect_rows(sample_labelled_documents(docs, labels, 100), "doc_id")
    ) == [(doc_id,) for doc_id in range(3, 20)]
    assert sample_labelled_documents(docs, labels, 5).count() == 5
