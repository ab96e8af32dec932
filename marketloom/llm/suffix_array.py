"""Find token n-grams that are duplicated across pages, using a suffix array."""

from __future__ import annotations

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes, using prefix doubling. Each iteration re-sorts only ties."""
    size = len(tokens)
    suffix_array = np.arange(size)
    unresolved = np.arange(size)
    # A suffix's rank is the first index of its tie group; the sentinel past the end has rank -1.
    ranks = np.full(size + 1, -1)
    keys, prefix_length = tokens, 1
    while len(unresolved):
        sort_order = np.argsort(keys)
        suffix_array[unresolved], keys = (
            suffix_array[unresolved][sort_order],
            keys[sort_order],
        )
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffix_array[unresolved]] = np.maximum.accumulate(
            np.where(is_group_start, unresolved, 0)
        )
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        tied_suffixes = suffix_array[unresolved]
        keys = (
            ranks[tied_suffixes] * (size + 1)
            + ranks[np.minimum(tied_suffixes + prefix_length, size)]
        )
        prefix_length = 2 * prefix_length
    return suffix_array


def count_pages_per_ngram(
    tokens: np.ndarray, page_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the distinct pages containing the n-gram of ``ngram_size`` tokens that starts at each position.

    Each page must end with a unique sentinel token so that matches cannot cross page boundaries.
    """
    suffix_array = build_suffix_array(tokens)
    # Suffixes that start with the same n-gram are adjacent; find the indices that match their predecessor.
    match_indices = np.arange(1, len(suffix_array))
    for offset in range(ngram_size):
        match_indices = match_indices[
            tokens[suffix_array[match_indices] + offset]
            == tokens[suffix_array[match_indices - 1] + offset]
        ]
    matches_previous = np.zeros(len(suffix_array) + 1, bool)
    matches_previous[match_indices] = True
    duplicate_indices = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    group_ids = np.cumsum(~matches_previous[duplicate_indices])
    starts = suffix_array[duplicate_indices]
    stride = page_ids.max(initial=0) + 1
    group_page_keys = np.sort(group_ids * stride + page_ids[starts])
    page_counts = np.ones(len(tokens), np.int64)
    page_counts[starts] = np.bincount(
        group_page_keys[np.diff(group_page_keys, prepend=-1) > 0] // stride
    )[group_ids]
    return page_counts
