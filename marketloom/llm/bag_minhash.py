"""BagMinHash (Ertl, 2018) for multisets (bags) of word shingles. Each signature component matches between two bags
with probability equal to their weighted Jaccard similarity.

Weights are integers, and each element has one rate-1 Poisson process per weight level 1, 2, 3, ... A bag includes
the points from an element's levels up to its weight. Each point is assigned to a random component, and the signature
keeps the earliest point per component. Two bags therefore match in a component if the earliest point of their union
is in their intersection.

Levels are grouped into the ranges 1, 2, 3-4, 5-8 and so on rather than simulated individually. Each range is a single
process with the combined rate of its levels, and each point is assigned to one of those levels at random. A process
stops once it passes the latest point in its bag's signature, so a long text samples about one point per shingle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from marketloom.llm.packed import (
    NOT_SPACE,
    HASH_MULTIPLIER,
    PackedTexts,
    positions_within_groups,
    mix64,
    group_hashes,
    windows,
)


class ShingleBags(NamedTuple):
    """The distinct elements of ``count`` bags, sorted by bag, with each element's bag index and weight."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def part(self, start: int, stop: int) -> ShingleBags:
        selection = slice(*np.searchsorted(self.owners, [start, stop]))
        return ShingleBags(
            stop - start,
            self.owners[selection] - start,
            self.elements[selection],
            self.weights[selection],
        )

    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.count).astype(np.int64)

    def digests(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash per bag. Identical bags have the same hash."""
        sums = np.zeros(self.count, np.uint64)
        np.add.at(
            sums,
            self.owners,
            mix64(self.elements + np.uint64(seed)) * self.weights.astype(np.uint64),
        )
        return sums.view(np.int64)


def build_shingle_bags(packed: PackedTexts, shingle_size: int) -> ShingleBags:
    """Count the shingles of ``shingle_size`` words in each text. A shorter text with any words yields one shingle."""
    starts, ends = packed.runs(NOT_SPACE)
    word_hashes = packed.hashes(starts, ends)
    text_indices = packed.owners(starts)
    word_counts = packed.per_text(starts)
    shingles, bag_indices = [], []
    for length in set(word_counts.clip(1, shingle_size).tolist()):
        length_mask = np.repeat(
            np.minimum(word_counts, shingle_size) == length, word_counts
        )
        hashes, window_starts = windows(
            word_hashes[length_mask], text_indices[length_mask], length
        )
        shingles.append(hashes)
        bag_indices.append(text_indices[length_mask][window_starts])
    shingles = np.concatenate(shingles)
    bag_indices = np.concatenate(bag_indices)
    order, group_starts, weights = group_hashes(shingles, bag_indices)
    counts = np.zeros(len(shingles), np.int64)
    counts[order[group_starts]] = weights
    distinct = np.flatnonzero(counts)
    distinct = distinct[np.argsort(bag_indices[distinct], kind="stable")]
    return ShingleBags(
        packed.count, bag_indices[distinct], shingles[distinct], counts[distinct]
    )


def compute_minhash_signatures(bags: ShingleBags, signature_size: int) -> np.ndarray:
    """Return one row of ``signature_size`` 64-bit components per bag. Signatures of empty bags are not meaningful."""
    range_counts = np.frexp(bags.weights - 1)[1] + 1
    range_indices = positions_within_groups(range_counts)
    bag_indices = np.repeat(bags.owners, range_counts)
    level_offsets = (1 << range_indices) >> 1
    rates = np.maximum(level_offsets, 1)
    included_levels = np.repeat(bags.weights, range_counts) - level_offsets
    seeds = mix64(
        np.repeat(bags.elements, range_counts) + range_indices.astype(np.uint64)
    )
    last_times = np.zeros(len(seeds))

    min_times = np.full((bags.count, signature_size), np.inf)
    n_sampled = 0
    while len(seeds):
        # All processes sample the same number of points in each step, so arrival times are independent of the bag.
        point_indices = np.arange(
            n_sampled, n_sampled + max(n_sampled // 2, 1), dtype=np.uint64
        )
        n_sampled += len(point_indices)
        time_bits = mix64(seeds + point_indices[:, None] * HASH_MULTIPLIER)
        assignment_bits = mix64(time_bits).view(np.int64)
        times = (
            last_times
            - np.cumsum(np.log(((time_bits >> np.uint64(11)) + 0.5) * 2.0**-53), axis=0)
            / rates
        )
        components = (assignment_bits >> 32 & 0xFFFFFFFF) * signature_size >> 32
        in_bag = assignment_bits & (rates - 1) < included_levels
        np.minimum.at(
            min_times.reshape(-1),
            (bag_indices * signature_size + components)[in_bag],
            times[in_bag],
        )

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_indices])
        state = (seeds, bag_indices, rates, included_levels, times[-1])
        seeds, bag_indices, rates, included_levels, last_times = (
            array[active] for array in state
        )
    # Points are identified by arrival time. Casting to float32 masks last-digit differences between processors.
    return mix64(min_times.astype(np.float32).view(np.uint32).astype(np.uint64))


def weighted_jaccard(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Return the exact weighted Jaccard similarity, sum(min weights) / sum(max weights), for each left-right pair."""
    if left.count > right.count:
        return weighted_jaccard(right, left).T
    vocabulary, codes = np.unique(
        np.concatenate([left.elements, right.elements]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left.elements)])
    weights = np.zeros(len(vocabulary), np.int64)
    intersection = np.zeros((left.count, right.count))
    for row in range(left.count):
        bag = left._replace(elements=left_codes).part(row, row + 1)
        weights[bag.elements] = bag.weights
        intersection[row] = np.bincount(
            right.owners, np.minimum(weights[right_codes], right.weights), right.count
        )
        weights[bag.elements] = 0
    return intersection / np.maximum(
        left.totals()[:, None] + right.totals() - intersection, 1
    )
