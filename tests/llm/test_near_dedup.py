import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from marketloom.llm import near_dedup
from marketloom.llm.bag_minhash import (
    build_shingle_bags,
    compute_minhash_signatures,
    weighted_jaccard,
)
from marketloom.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from marketloom.llm.packed import PackedTexts
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def make_shingle_bags(texts, shingle_size):
    return build_shingle_bags(PackedTexts(pa.array(texts)), shingle_size)


def brute_force_clusters(texts):
    tokenized_texts = [split_words(text.lower()) for text in texts]
    shingles = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized_texts
    ]
    cluster_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (
            not shingles[left].keys().isdisjoint(shingles[right])
            and cluster_ids[left] != cluster_ids[right]
        ):
            if (
                5 * (shingles[left] & shingles[right]).total()
                >= 4 * (shingles[left] | shingles[right]).total()
            ):
                min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


@pytest.mark.parametrize(
    "left, right, similarity",
    [
        ("a b c", "b c d", 2 / 4),
        ("a " * 3, "a " * 4, 3 / 4),
        ("a " * 700 + "b", "a " * 1000 + "b " * 50 + "c", 701 / 1051),
        ("a b " * 5 + "c", "a " * 7 + "c c", 6 / 14),
        ("a", "b", 0),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(left, right, similarity):
    left_signature, right_signature = compute_minhash_signatures(
        make_shingle_bags([left, right], 1), 20_000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.012
    )
    assert weighted_jaccard(
        make_shingle_bags([left], 1), make_shingle_bags([right], 1)
    ).tolist() == [[similarity]]


def test_signature_is_independent_of_other_texts_in_batch():
    text = generate_text(0, 300, vocabulary=3)
    assert (
        compute_minhash_signatures(make_shingle_bags([text], 5), 192)[0]
        == compute_minhash_signatures(
            make_shingle_bags(["x", "", text, generate_text(1, 900)], 5), 192
        )[2]
    ).all()


def test_clusters_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_dedup, "_TILE_NODES", 7)
    monkeypatch.setattr(near_dedup, "_TILE_SHINGLES", 1000)
    rng = random.Random(0)
    passage = generate_text("shared", 90)
    texts = [generate_text(seed, rng.choice([3, 60, 200])) for seed in range(15)]
    texts += [
        f"{passage} {generate_text(-seed, rng.randint(5, 40))}" for seed in range(1, 60)
    ]
    texts += ["a b c d e " * copies for copies in (1, 10, 11, 30)]
    for variant_id in range(200):
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 2, 3])):
            words[rng.randrange(len(words))] = f"edit{variant_id}"
        texts.append(rng.choice([str.upper, str])(rng.choice(" \n").join(words)))
    rng.shuffle(texts)
    cluster_ids = brute_force_clusters(texts)
    expected = [
        (doc_id, cluster_id, cluster_ids.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert (
        sorted(collect_rows(near_duplicate_classes(documents(spark, texts))))
        == expected
    )


def test_handles_edge_cases_and_clashing_columns(spark):
    longest_text = max((row[1] or "" for row in EDGE_CASE_ROWS), key=len)
    extra_rows = [
        (1, ""),
        (9999, f"{generate_text(1, 9000)} {longest_text}"),
        (None, generate_text("twice", 30)),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    )
    expected = {(*row[:2], "mine", "mine") for row in [*EDGE_CASE_ROWS, (1, "")]}
    assert Counter(
        collect_rows(deduplicated, "doc_id", "text", "kept", "repeat")
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
