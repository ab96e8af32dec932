"""Text statistics used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from marketloom.llm.documents import text_or_empty
from marketloom.llm.packed import (
    NOT_SPACE,
    PackedTexts,
    build_byte_mask,
    iter_packed_batches,
    group_hashes,
    windows,
)

_REPEAT_WINDOW = 5
_UTF8_CONTINUATION_BYTES = build_byte_mask(bytes(range(0x80, 0xC0)))
_CHARACTER_CLASSES = {
    "word_chars": NOT_SPACE & ~_UTF8_CONTINUATION_BYTES,
    "n_symbols": build_byte_mask(b"#*$%&|<>"),
    "n_punctuation": build_byte_mask(string.punctuation.encode()),
    "n_capitals": build_byte_mask(string.ascii_uppercase.encode()),
    "n_digits": build_byte_mask(string.digits.encode()),
}

COUNT_COLUMNS = [
    "n_words",
    *_CHARACTER_CLASSES,
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
]


def text_counts() -> Column:
    """Return a struct of ``COUNT_COLUMNS`` computed over the row's full ``text``. All counts are 0 for null text.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, and ``n_repeat_words`` counts
    words covered by a 5-gram that occurs at least twice in the text. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_batch_counts(batch) for batch in iter_packed_batches(texts)]
        )

    # Prevent the optimizer from evaluating the UDF once for a filter and again for the output.
    return compute_counts.asNondeterministic()(text_or_empty())


def _compute_batch_counts(batch: PackedTexts) -> pa.Array:
    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=batch.count)

    def count_distinct_per_text(
        hashes: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        sort_order, group_starts, _ = group_hashes(hashes, text_indices)
        return count_per_text(text_indices[sort_order[group_starts]])

    histogram_offsets = np.repeat(np.arange(batch.count) * 256, np.diff(batch.bounds))
    byte_counts = np.bincount(
        histogram_offsets + batch.data, minlength=batch.count * 256
    ).reshape(-1, 256)
    counts = {
        name: byte_counts[:, byte_mask].sum(axis=1)
        for name, byte_mask in _CHARACTER_CLASSES.items()
    }

    word_starts, word_ends = batch.runs(NOT_SPACE)
    word_hashes = batch.hashes(word_starts, word_ends)
    text_indices = batch.owners(word_starts)
    counts["n_words"] = count_per_text(text_indices)
    counts["n_distinct_words"] = count_distinct_per_text(word_hashes, text_indices)
    counts["n_repeat_words"] = count_per_text(
        text_indices[_in_repeated_window(word_hashes, text_indices)]
    )

    line_starts, line_ends = batch.runs(~build_byte_mask(b"\n"))
    has_word = np.searchsorted(word_starts, line_ends) > np.searchsorted(
        word_starts, line_starts
    )
    line_hashes = batch.hashes(line_starts[has_word], line_ends[has_word])
    line_text_indices = batch.owners(line_starts[has_word])
    counts["n_lines"] = count_per_text(line_text_indices)
    counts["n_dup_lines"] = counts["n_lines"] - count_distinct_per_text(
        line_hashes, line_text_indices
    )
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _in_repeated_window(
    word_hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    window_hashes, window_starts = windows(word_hashes, text_indices, _REPEAT_WINDOW)
    sort_order, _, group_sizes = group_hashes(
        window_hashes, text_indices[window_starts]
    )
    repeated_starts = window_starts[sort_order[np.repeat(group_sizes > 1, group_sizes)]]
    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
