"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed byte n-grams.
A classifier that only separates Spanish from Portuguese can devote all its weights to the differences between them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    create_map,
    lit,
    row_number,
    when,
    xxhash64,
)

from marketloom.llm.documents import limit_arrow_batch_size, text_or_empty

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language forms its own family.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tk tr tt uz",
    "Semitic": "am ar he mt",
    "Iranian": "fa ku ps tg",
    "Indo-Aryan": "as bn gu hi mr ne or pa si ur",
    "Dravidian": "kn ml ta te",
    "Austronesian": "id jv mg ms su tl",
}

_NGRAM_BITS = 14
_DIMENSIONS = 1 << _NGRAM_BITS
# Lowercases ASCII letters and leaves non-ASCII bytes unchanged; digits and punctuation become spaces.
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
).lower()
# Each training text is augmented with excerpts of these word counts, so that the model also handles short texts.
_EXCERPT_WORDS = (1, 2, 3, 8)
_SVM_PENALTY = 4.0
_TRAINING_EPOCHS = 10
_MAX_LANGUAGES = 1000
_MAX_MODEL_BYTES = 256 << 20

SparseVector = tuple[np.ndarray, np.ndarray]
Languages = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, and SVM weights per class pair. Positive margins favour the first class."""

    families: Sequence[Languages]
    machines: Mapping[tuple[Languages, Languages], np.ndarray]

    def predict(self, text: bytes | None) -> tuple[str, float]:
        if text is None or not self.families:
            return UNDETERMINED, 0.0
        vector = _ngram_vector(text)
        family, family_score = self._vote(self.families, vector)
        (language,), language_score = self._vote(
            [(member,) for member in family], vector
        )
        return language, family_score * language_score

    def _vote(
        self, classes: Sequence[Languages], vector: SparseVector
    ) -> tuple[Languages, float]:
        """Return the class with the most one-vs-one votes, and a confidence based on its minimum margin."""
        indices, values = vector
        margins = {label: [math.inf] for label in classes}
        for first, second in combinations(classes, 2):
            margin = float(self.machines[first, second].take(indices) @ values)
            margins[first].append(margin)
            margins[second].append(-margin)
        winner = max(
            classes,
            key=lambda label: (
                sum(pair_margin > 0 for pair_margin in margins[label]),
                min(margins[label]),
            ),
        )
        return winner, (1 + math.tanh(2 * min(margins[winner]))) / 2


def train_language_model(
    docs: DataFrame, max_examples: int = 500, families: Mapping[str, str] = FAMILIES
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, using at most ``max_examples`` distinct texts per language.

    Rows with a null language or no letters are skipped. Each SVM is fitted in its own task.
    Raises ``ValueError`` if there are too many languages for the model to fit in a 256 MB broadcast.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter())
    labelled = labelled.select(
        col("lang").cast("string"), "text", xxhash64("text").alias("draw")
    )
    counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(_MAX_LANGUAGES + 1)
    )
    groups = _group_by_family([language for language, _ in counts], families)
    pairs = list(combinations(groups, 2))
    pairs += [
        ((first,), (second,))
        for group in groups
        for first, second in combinations(group, 2)
    ]
    if len(counts) > _MAX_LANGUAGES or len(pairs) * _DIMENSIONS * 4 > _MAX_MODEL_BYTES:
        raise ValueError(
            f"{len(counts)} languages in {len(groups)} families make too large a model"
        )
    if not pairs:
        return LanguageModel(groups, {})

    pair_labels = [
        {"machine": pair_index, "lang": language, "sign": label}
        for pair_index, pair in enumerate(pairs)
        for class_languages, label in zip(pair, (1, -1))
        for language in class_languages
    ]
    pair_labels = broadcast(
        docs.sparkSession.createDataFrame(pa.Table.from_pylist(pair_labels))
    )
    examples = _sample_per_language(labelled, dict(counts), max_examples).join(
        pair_labels, "lang"
    )
    fitted = (
        examples.groupBy("machine")
        .applyInArrow(_fit_svm, "machine long, weights binary")
        .collect()
    )
    return LanguageModel(
        groups,
        {
            pairs[pair_index]: np.frombuffer(weights, np.float32)
            for pair_index, weights in fitted
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, predicted from the full ``text`` alone, without a shuffle.

    Texts that are null or have no letters get 'und' and 0, as do all texts if the model has no languages.
    Ties go to the class with the largest minimum margin. Duplicate rows get the same result, other columns pass
    through, and existing ``lang_pred`` and ``score`` columns are overwritten. Empty input yields empty output.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array([model.predict(text.as_py()) for text in texts], result_type)

    text = when(_has_letter(), col("text")).cast("binary")
    predicted = limit_arrow_batch_size(docs).withColumn("lang_pred", predict(text))
    return predicted.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, str]
) -> list[Languages]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    groups = defaultdict(list)
    for language in sorted(languages):
        code = language.lower().replace("_", "-").split("-")[0]
        groups[family_by_code.get(code, code)].append(language)
    return [tuple(group) for group in groups.values()]


def _sample_per_language(
    labelled: DataFrame, counts: Mapping[str, int], max_examples: int
) -> DataFrame:
    """Sample the lowest-hash texts per language. Pre-filtering limits the shuffle to about twice the sample size."""
    fraction_entries = [
        lit(item)
        for language, count in counts.items()
        for item in (language, 2 * max_examples / count)
    ]
    candidates = labelled.filter(
        col("draw") / 2.0**64 + 0.5 <= create_map(*fraction_entries)[col("lang")]
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = (
        candidates.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= max_examples)
    )
    return sampled.select("lang", "place", col("text").cast("binary"))


def _ngram_vector(text: bytes) -> SparseVector:
    """Return a unit-norm sparse vector of the square roots of the text's relative 2- to 4-gram frequencies."""
    letters = np.frombuffer(
        b" " + text.translate(_LETTER_TRANSLATION_TABLE) + b" ", np.uint8
    ).astype(np.uint32)
    ngrams = [letters]
    for offset in range(1, 4):
        ngrams.append(ngrams[-1][:-1] << 8 | letters[offset:])
    buckets = np.concatenate(ngrams[1:]) * np.uint32(0x9E3779B1) >> (32 - _NGRAM_BITS)
    counts = np.bincount(buckets)
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices].astype(np.float32) / len(buckets))


def _fit_svm(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
    rng = np.random.default_rng(0)
    vectors, labels = [], []
    for text, label in zip(examples["text"].to_pylist(), examples["sign"].to_pylist()):
        words = text.split()
        starts = rng.integers(len(words), size=len(_EXCERPT_WORDS))
        excerpts = [
            b" ".join(words[start : start + length])
            for start, length in zip(starts, _EXCERPT_WORDS)
        ]
        vectors += map(_ngram_vector, [text, *excerpts])
        labels += [label] * (1 + len(excerpts))
    weights = _dual_coordinate_descent(vectors, labels, rng)
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _dual_coordinate_descent(
    vectors: list[SparseVector], labels: list[int], rng: np.random.Generator
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss (Hsieh et al., 2008). Assumes unit-norm vectors."""
    weights = np.zeros(_DIMENSIONS, np.float32)
    duals = [0.0] * len(vectors)
    ridge = 1 / (2 * _SVM_PENALTY)
    for _ in range(_TRAINING_EPOCHS):
        for row in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[row]
            gradient = (
                labels[row] * float(weights.take(indices) @ values)
                - 1
                + ridge * duals[row]
            )
            step = max(-duals[row], -gradient / (1 + ridge))
            if step:
                duals[row] += step
                weights[indices] += step * labels[row] * values
    return weights
