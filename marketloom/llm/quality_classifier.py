"""Text quality scoring using logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates (FTRL-Proximal; McMahan et al., 2013), whose
L1 penalty leaves most weights at exactly zero. Tasks train on shards of the examples, and their states are
averaged after each epoch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from marketloom.llm.documents import (
    limit_arrow_batch_size,
    sample_labelled_documents,
    text_or_empty,
)
from marketloom.llm.packed import (
    ALPHANUMERIC,
    NOT_SPACE,
    HASH_MULTIPLIER,
    PackedTexts,
    iter_packed_batches,
    windows,
)
from marketloom.sources.scratch import Scratch

_HASH_BITS = 18
_DIMENSIONS = 1 << _HASH_BITS
_NGRAM_WORDS = (1, 2)
_INTERCEPT_INDEX = 0
_EXAMPLES_PER_TASK = 2000
# Shards report deltas as integer multiples of this unit, so their sums do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-36


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings: per-weight learning rate ``alpha / (beta + sqrt(n))``, L1 and L2 penalties, and epoch count."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    passes: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the current weights from the adjusted gradient sums ``z`` and the squared gradient sums ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        old_n = n[indices]
        weights = self.weights(z[indices], old_n)
        gradient = (_logistic(weights @ values) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hash bucket, 2 MB in total regardless of corpus size."""

    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that the row's ``text`` has label 1."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self._score(batch) for batch in iter_packed_batches(texts)]
                )
            )

        # Mark as nondeterministic so the optimizer does not score a row once for a filter and again for the output.
        return predict_quality.asNondeterministic()(text_or_empty())

    def _score(self, batch: PackedTexts) -> np.ndarray:
        text_indices, indices, values = _extract_sparse_features(batch)
        return _logistic(np.bincount(text_indices, self.weights[indices] * values))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    optimizer: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train on the full text of at most ``max_examples`` documents; ``labels`` has ``doc_id`` and ``label``.

    Null ids and null or conflicting labels are dropped, and duplicate rows count once. With no examples, all
    weights are 0 and every score is 0.5. The model does not depend on how the input is partitioned.
    """

    @arrow_udf("indices array<int>, values array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_build_feature_arrays(batch) for batch in iter_packed_batches(texts)]
        )

    z = np.zeros(_DIMENSIONS)
    n = np.zeros(_DIMENSIONS)
    with Scratch() as scratch:
        sample = sample_labelled_documents(
            limit_arrow_batch_size(docs), labels, max_examples
        ).withColumn("features", extract_features("text"))
        examples = scratch.store(sample.select("doc_id", "label", "features.*"))
        num_shards = math.ceil(examples.count() / _EXAMPLES_PER_TASK)
        for epoch in range(optimizer.passes if num_shards else 0):
            shuffled = examples.withColumn("turn", xxhash64("doc_id", lit(epoch)))
            z, n = _run_averaged_epoch(shuffled, num_shards, optimizer, z, n)
    return QualityModel(optimizer.weights(z, n))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1, based only on the full ``text``. Requires no shuffle.

    A null or empty text has no n-grams and gets the intercept-only score. Duplicate rows get the same score, other
    columns pass through, and an existing ``score`` column is replaced. Empty input returns an empty result.
    """
    return limit_arrow_batch_size(docs).withColumn("score", model.score())


def _run_averaged_epoch(
    examples: DataFrame,
    num_shards: int,
    optimizer: FtrlConfig,
    z: np.ndarray,
    n: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    def train_shard(shard: pa.Table) -> pa.Table:
        local_z, local_n = z.copy(), n.copy()
        for row in np.argsort(shard["turn"].to_numpy()).tolist():
            indices, values = (
                shard[name][row].values.to_numpy() for name in ("indices", "values")
            )
            optimizer.update(
                local_z,
                local_n,
                indices,
                values.astype(float),
                shard["label"][row].as_py(),
            )
        updated = np.flatnonzero(local_n != n)
        z_delta, n_delta = np.rint(
            np.stack([local_z - z, local_n - n])[:, updated] / _FIXED_POINT_UNIT
        ).astype(np.int64)
        return pa.table({"bucket": updated, "z": z_delta, "n": n_delta})

    sharded = examples.withColumn("shard", pmod("turn", num_shards)).groupBy("shard")
    deltas = sharded.applyInArrow(train_shard, "bucket long, z long, n long")
    # Materialising the sums frees the shuffled examples before the next epoch.
    with Scratch() as scratch:
        buckets, *sums = (
            scratch.store(deltas.groupBy("bucket").sum("z", "n")).toArrow().columns
        )
    z_delta, n_delta = (
        np.bincount(buckets, total, _DIMENSIONS) * _FIXED_POINT_UNIT / num_shards
        for total in sums
    )
    return z + z_delta, n + n_delta


def _logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _hash_tokens(batch: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each token (a word or a run of punctuation), in order.

    A word identical to the previous word is replaced with a shared sentinel token.
    """
    word_spans = batch.runs(ALPHANUMERIC)
    punct_spans = batch.runs(NOT_SPACE & ~ALPHANUMERIC)
    word_hashes = batch.hashes(*word_spans)
    text_indices = batch.owners(word_spans[0])
    word_hashes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ] = HASH_MULTIPLIER
    starts = np.concatenate([word_spans[0], punct_spans[0]])
    order = np.argsort(starts, kind="stable")
    return np.concatenate([word_hashes, batch.hashes(*punct_spans)])[
        order
    ], batch.owners(starts[order])


def _extract_sparse_features(
    batch: PackedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and value (square root of relative n-gram frequency) of each non-zero feature."""
    tokens, token_text_indices = _hash_tokens(batch)
    keys = [np.arange(batch.count) << _HASH_BITS | _INTERCEPT_INDEX]
    for width in _NGRAM_WORDS:
        hashes, starts = windows(tokens, token_text_indices, width)
        buckets = np.maximum(
            hashes >> np.uint64(64 - _HASH_BITS), _INTERCEPT_INDEX + 1
        ).astype(np.int64)
        keys.append(token_text_indices[starts] << _HASH_BITS | buckets)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices = keys >> _HASH_BITS
    indices = keys & (_DIMENSIONS - 1)
    values = np.where(
        indices == _INTERCEPT_INDEX,
        1.0,
        np.sqrt(counts / np.bincount(text_indices, counts)[text_indices]),
    )
    return text_indices, indices, values


def _build_feature_arrays(batch: PackedTexts) -> pa.Array:
    text_indices, indices, values = _extract_sparse_features(batch)
    offsets = np.searchsorted(text_indices, np.arange(batch.count + 1)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, array)
        for array in (indices.astype(np.int32), values.astype(np.float32))
    ]
    return pa.StructArray.from_arrays(list_arrays, ["indices", "values"])
