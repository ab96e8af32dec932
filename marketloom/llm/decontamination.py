"""Detect and remove passages that training documents share with benchmark items.

Item words are indexed in a generalised suffix automaton. Each task streams its documents through the automaton to
find the longest item passage ending at each word. A single pass does not shuffle documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    regexp_count,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketloom.llm.documents import (
    DOC_KEY_COLUMNS,
    limit_arrow_batch_size,
    key_columns,
    duplicate_row_number,
    text_or_empty,
    unpack_documents,
    join_decisions,
)
from marketloom.llm.packed import ALPHANUMERIC, PackedTexts, byte_sizes, slice_by_size
from marketloom.llm.running import with_running_totals
from marketloom.llm.suffix_automaton import SuffixAutomaton
from marketloom.operators.summaries import union_by_name
from marketloom.sources.scratch import Scratch, store

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPAN_FIELDS = ("start_word", "end_word", "start", "end")
_OVERLAP_SCHEMA = f"struct<n_words: long, spans: array<struct<{': long, '.join(_SPAN_FIELDS)}: long>>, items: array<string>>"

Span = tuple[int, int, int, int]
Overlap = tuple[int, list[Span], list[str]]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    words_per_pass: int = 300_000,
) -> DataFrame:
    """Add ``n_words``, the ``spans`` matching ``items``, the matched word count ``n_hit``, and matching ``item_ids``.

    ``items`` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters (lowercased), digits and
    non-ASCII characters. A shared passage is a match if it has at least ``min_words`` words or covers at least
    ``min_coverage`` of its item. Overlapping or adjacent spans are merged. Each span has ``start`` and ``end``
    offsets in code points (end exclusive) and the corresponding word offsets.

    Each automaton holds at most ``words_per_pass`` item words plus one extra item, which bounds the data sent to
    tasks. Larger benchmarks require multiple passes over the documents and give the same result.

    Null and empty texts in either input have no words and never match; long texts are not truncated. Item IDs are
    deduplicated and sorted as strings, with null as the empty string. Duplicate documents each get the same result.
    Other columns pass through, except that those sharing a name with an output column are overwritten. Empty
    ``items`` produces no matches, and empty ``docs`` produces no rows.
    """
    overlap_df = _with_overlap(
        docs, items, min_words, min_coverage, words_per_pass, across_cuts=False
    )
    overlap = col("overlap")
    return unpack_documents(
        overlap_df,
        n_words=overlap["n_words"],
        n_hit=_count_matched_words(),
        spans=overlap["spans"],
        item_ids=overlap["items"],
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_match_ratio: float = 0.5,
    words_per_pass: int = 300_000,
) -> DataFrame:
    """Replace each span detected by ``find_contamination`` with a newline.

    If removing a span joins the surrounding words into a new match, that match is removed too, so searching the
    output finds no contamination.

    Documents whose fraction of matched words exceeds ``max_match_ratio`` are dropped. Documents without matches
    (including null and empty texts) and all columns other than ``text`` are returned unchanged.
    """
    overlap_df = _with_overlap(
        docs, items, min_words, min_coverage, words_per_pass, across_cuts=True
    )
    text = col("doc.text")
    spans = col("overlap.spans")
    starts = array_prepend(spans["end"], lit(0))
    ends = array_append(spans["start"], F.length(text).cast("long"))
    segments = zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )
    cleaned_text = when(size(spans) > 0, array_join(segments, "\n")).otherwise(text)
    return unpack_documents(
        overlap_df.where(
            _count_matched_words() <= max_match_ratio * col("overlap.n_words")
        ),
        text=cleaned_text,
    )


def _count_matched_words() -> Column:
    span_lengths = transform(
        "overlap.spans", lambda span: span["end_word"] - span["start_word"]
    )
    return aggregate(
        span_lengths, lit(0).cast("long"), lambda acc, length: acc + length
    )


def _with_overlap(
    docs: DataFrame,
    items: DataFrame,
    min_words: int,
    min_coverage: float,
    words_per_pass: int,
    across_cuts: bool,
) -> DataFrame:
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    items = items.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    items = items.withColumn("size", regexp_count("text", lit(_WORD_PATTERN))).where(
        col("size") > 0
    )
    items = with_running_totals(
        items, ["item_id", xxhash64("text")], {"words": col("size")}
    )
    items = items.withColumn(
        "part", floor((col("words") - col("size")) / words_per_pass)
    )
    parts = sorted(part for (part,) in items.select("part").distinct().collect()) or [0]

    def run_search_pass(df: DataFrame, part: int) -> DataFrame:
        matcher = _PassageMatcher(
            items.where(col("part") == part).toArrow(), min_words, min_coverage
        )
        return df.withColumn(
            "overlap",
            matcher.overlap(text_or_empty("doc.text"), col("overlap"), across_cuts),
        )

    null_overlap = lit(None).cast(_OVERLAP_SCHEMA).alias("overlap")
    df = limit_arrow_batch_size(docs).select(
        *key_columns(), struct("*").alias("doc"), null_overlap
    )
    # A task holds one automaton at a time. Earlier passes store only their matches, which the final pass merges.
    if len(parts) > 1:
        pass_dfs = (
            run_search_pass(df, part) for part in (parts if across_cuts else parts[:-1])
        )
        match_dfs = [
            store(pass_df.where(size("overlap.spans") > 0).drop("doc"))
            for pass_df in pass_dfs
        ]
        merge_exprs = (
            flatten(collect_list(f"overlap.{name}")).alias(name)
            for name in ("spans", "items")
        )
        previous_matches = (
            union_by_name(match_dfs)
            .distinct()
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(struct(*merge_exprs).alias("overlap"))
        )
        if across_cuts:
            previous_matches = _search_until_converged(
                docs,
                previous_matches,
                [partial(run_search_pass, part=part) for part in parts],
            )
        df = join_decisions(docs, previous_matches, "left")
    return run_search_pass(df, parts[-1])


def _search_until_converged(
    docs: DataFrame,
    matches: DataFrame,
    search_passes: list[Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Rescan matched documents until spans stop growing, since one pass's removal can create a match for another."""
    with Scratch() as scratch:
        df = join_decisions(docs.select("doc_id", "text"), matches).withColumn(
            "repeat", duplicate_row_number()
        )
        df, n_matched = scratch.store(df.where(col("repeat") == 1)), None
        while True:
            for search_pass in search_passes:
                previous_df, df = df, scratch.store(search_pass(df))
                scratch.release(previous_df)
            previous_n_matched, n_matched = (
                n_matched,
                df.agg(F.sum(_count_matched_words())).first()[0],
            )
            if n_matched == previous_n_matched:
                return store(df.select(*DOC_KEY_COLUMNS, "overlap"))


class _PassageMatcher:
    """Suffix automaton over a batch of items, tracking which states end a passage long enough to be a match."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float) -> None:
        packed = PackedTexts(pc.ascii_lower(items["text"].combine_chunks()))
        starts, ends = packed.runs(ALPHANUMERIC)
        tokens, vocabulary = pd.factorize(packed.hashes(starts, ends))
        sequences = [
            item_tokens.tolist()
            for item_tokens in np.split(tokens, np.cumsum(packed.per_text(starts)))[:-1]
        ]
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = automaton = SuffixAutomaton(sequences)

        matches_by_state = defaultdict(lambda: defaultdict(set))
        self._shortest = min_words
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            min_length = min(min_words, math.ceil(min_coverage * len(sequence)))
            self._shortest = min(self._shortest, min_length)
            for state in automaton.windows(sequence, min_length):
                matches_by_state[state][min_length].add(item_id)
        # For each state, store (required match length, item IDs) pairs. A state inherits the pairs of its suffix
        # link, because the link's strings are suffixes of its own.
        self._passages: list[tuple] = [()] * len(automaton.links)
        for state in sorted(
            range(1, len(automaton.links)), key=automaton.lengths.__getitem__
        ):
            self._passages[state] = self._passages[automaton.links[state]] + tuple(
                matches_by_state.get(state, {}).items()
            )

    def overlap(
        self, text: Column, previous_overlap: Column, across_cuts: bool
    ) -> Column:
        """Return the overlap between the text and these items, merged with ``previous_overlap`` from earlier passes.

        If ``across_cuts`` is set, words outside all spans are rescanned until no matches remain.
        """

        @arrow_udf(_OVERLAP_SCHEMA)
        def search(texts: pa.Array, previous_overlaps: pa.Array) -> pa.Array:
            spans_type = pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64())))
            overlap_type = pa.struct(
                {
                    "n_words": pa.int64(),
                    "spans": spans_type,
                    "items": pa.list_(pa.string()),
                }
            )
            batch_results = (
                self._search(texts[batch], previous_overlaps[batch], across_cuts)
                for batch in slice_by_size(byte_sizes(texts))
            )
            return pa.array(
                [row for batch in batch_results for row in batch], overlap_type
            )

        # Mark as nondeterministic so the optimizer does not evaluate the UDF for both a filter and the projection.
        return search.asNondeterministic()(text, previous_overlap)

    def _search(
        self, texts: pa.Array, previous_overlaps: pa.Array, across_cuts: bool
    ) -> Iterator[Overlap]:
        overlaps = [
            row or {"spans": [], "items": []} for row in previous_overlaps.to_pylist()
        ]
        spans = [[tuple(span.values()) for span in row["spans"]] for row in overlaps]
        items = [set(row["items"]) for row in overlaps]

        packed = PackedTexts(pc.ascii_lower(texts))
        starts, ends = packed.runs(ALPHANUMERIC)
        text_indices = packed.owners(starts)
        word_offsets = np.searchsorted(starts, packed.bounds)
        tokens = self._vocabulary.get_indexer(packed.hashes(starts, ends))

        def record_matches(word_indices: np.ndarray) -> list[int]:
            """Record matches among the given words, treating them as contiguous. Return the matching row indices."""
            matches = []
            for start, stop, item_ids in self._hits(
                tokens[word_indices], text_indices[word_indices]
            ):
                matches.append((start, stop - 1))
                items[text_indices[word_indices[start]]] |= item_ids
            if not matches:
                return []
            first_words, last_words = word_indices[np.array(matches).T]
            rows = text_indices[first_words]
            continuation_offsets = np.flatnonzero(packed.data >> 6 == 2)
            offsets = np.stack(
                [packed.bounds[rows], starts[first_words], ends[last_words]]
            )
            offsets -= np.searchsorted(continuation_offsets, offsets)
            span_bounds = np.vstack(
                [
                    np.stack([first_words, last_words + 1]) - word_offsets[rows],
                    offsets[1:] - offsets[0],
                ]
            )
            for row, span in zip(rows.tolist(), span_bounds.T.tolist()):
                spans[row].append(tuple(span))
            return np.unique(rows).tolist()

        n_words = np.diff(word_offsets).tolist()
        record_matches(np.arange(len(tokens)))
        rows_to_rescan = (
            [row for row, row_spans in enumerate(spans) if row_spans]
            if across_cuts
            else []
        )
        while rows_to_rescan:
            rows_to_rescan = record_matches(
                np.concatenate(
                    [
                        word_offsets[row]
                        + _find_uncovered_word_indices(spans[row], n_words[row])
                        for row in rows_to_rescan
                    ]
                )
            )
        return zip(n_words, map(_merged, spans), map(sorted, items))

    def _hits(
        self, tokens: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, int, set[str]]]:
        """Yield the start and end token offsets of each match, with the IDs of the items that contain it."""
        for start, stop in self._known_runs(tokens, text_indices):
            matches = self._automaton.longest_matches(tokens[start:stop].tolist())
            for end, (state, match_length) in enumerate(matches, start + 1):
                for min_length, item_ids in self._passages[state]:
                    if match_length >= min_length:
                        yield end - min_length, end, item_ids

    def _known_runs(
        self, tokens: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return in-vocabulary token ranges long enough to match. Any other token resets the automaton to its root."""
        in_vocab = tokens >= 0
        continues_run = (
            in_vocab[1:] & in_vocab[:-1] & (text_indices[1:] == text_indices[:-1])
        )
        starts = np.flatnonzero(in_vocab & ~np.append(False, continues_run))
        stops = np.flatnonzero(in_vocab & ~np.append(continues_run, False)) + 1
        long_enough = stops - starts >= self._shortest
        return zip(starts[long_enough].tolist(), stops[long_enough].tolist())


def _find_uncovered_word_indices(spans: list[Span], n_words: int) -> np.ndarray:
    """Return the indices of words not covered by any span."""
    uncovered = np.ones(n_words, bool)
    for start_word, end_word, *_ in spans:
        uncovered[start_word:end_word] = False
    return np.flatnonzero(uncovered)


def _merged(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start_word, end_word, start, end in sorted(spans):
        if merged and start_word <= merged[-1][1]:
            start_word, previous_end_word, start, previous_end = merged.pop()
            end_word = max(end_word, previous_end_word)
            end = max(end, previous_end)
        merged.append((start_word, end_word, start, end))
    return merged
