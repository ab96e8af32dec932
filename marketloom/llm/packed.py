"""Vectorised word tokenisation and hashing for batches of texts within a task.

Input is processed in packed batches with a fixed byte limit, so a task's memory use depends only on that limit and
on the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BATCH_BYTES = 1 << 19
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask(byte_values: bytes, non_ascii: bool = False) -> np.ndarray:
    """Build a boolean lookup table that marks ``byte_values`` and, optionally, all non-ASCII bytes."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    mask[128:] |= non_ascii
    return mask


NOT_SPACE = ~build_byte_mask(b" \t\n\v\f\r")
ALPHANUMERIC = build_byte_mask(
    bytes(code for code in range(128) if chr(code).isalnum()), non_ascii=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values that decorrelates similar inputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each item's zero-based index within its group, for consecutive groups of sizes ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class PackedTexts:
    """Texts packed into one UTF-8 byte array, each terminated by a line feed. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        _, offsets, content = terminated.buffers()
        self.count = len(texts)
        self.bounds = np.frombuffer(offsets, np.int64, self.count + 1)
        padded = np.concatenate(
            [np.frombuffer(content, np.uint8, self.bounds[-1]), np.zeros(8, np.uint8)]
        )
        self.data = padded[:-8]
        self._eight_bytes_at = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def runs(self, byte_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of maximal runs of matching bytes. The mask must exclude the line feed."""
        boundaries = np.flatnonzero(np.diff(byte_mask.take(self.data), prepend=False))
        return boundaries[0::2], boundaries[1::2]

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions that fall in each text. ``positions`` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. ``positions`` must be sorted ascending."""
        return np.repeat(np.arange(self.count), self.per_text(positions))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span, eight bytes at a time. Spans must be non-empty."""
        chunk_counts = (ends - starts + 7) >> 3
        offsets = np.repeat(starts, chunk_counts) + 8 * positions_within_groups(
            chunk_counts
        )
        remaining = (np.repeat(ends, chunk_counts) - offsets).astype(np.uint64)
        values = self._eight_bytes_at[offsets] << (64 - 8 * np.minimum(remaining, 8))
        return np.diff(
            np.cumsum(mix64(values + remaining * HASH_MULTIPLIER))[
                np.cumsum(chunk_counts) - 1
            ],
            prepend=np.uint64(0),
        )


def slice_by_size(sizes: np.ndarray, limit: int = TEXT_BATCH_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds ``limit`` by at most one row."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_sizes(texts: pa.Array) -> np.ndarray:
    # Add a fixed overhead per row to bound the row count of a batch of very short texts.
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 256


def iter_packed_batches(
    texts: pa.Array, limit: int = TEXT_BATCH_BYTES
) -> Iterator[PackedTexts]:
    return (
        PackedTexts(texts[batch_slice])
        for batch_slice in slice_by_size(byte_sizes(texts), limit)
    )


def windows(
    hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram of ``width`` words that lies within a single text."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for offset in range(1, width):
        combined = combined * HASH_MULTIPLIER + hashes[offset : offset + count]
    starts = np.flatnonzero(text_indices[:count] == text_indices[width - 1 :])
    return mix64(combined[starts]), starts


def group_hashes(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal hashes within each text. Return the sort order, the group offsets in that order, and group sizes."""
    keys = hashes + text_indices.astype(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return order, starts, np.diff(starts, append=len(keys))
