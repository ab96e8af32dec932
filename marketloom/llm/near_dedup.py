"""Near-duplicate detection by weighted Jaccard similarity of word shingle bags (multisets).

1. Compute a BagMinHash signature and a bag digest for each document in one scan. Identical bags collapse to one node.
2. Split the signatures into LSH bands. Nodes with the same value in a band share a bucket.
3. Verify each node against the leaders (most representative nodes) of its buckets using exact similarity. This
   connects a cluster of near duplicates of any size in linear time.
4. If a bucket still contains several classes, compare its *unmatched* nodes, those outside the largest class, with
   all others by signature. Verify the resulting candidates against the largest class, or against each other.
   Bucket sizes are therefore never capped.

Comparisons run in tiles of bounded size. A text is sent to a tile once, and a tile emits at most one edge per node.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from marketloom.functions.columns import alias_columns
from marketloom.llm.bag_minhash import (
    build_shingle_bags,
    compute_minhash_signatures,
    weighted_jaccard,
)
from marketloom.llm.components import connected_components, compute_spanning_edges
from marketloom.llm.documents import (
    DOC_KEY_COLUMNS,
    limit_arrow_batch_size,
    key_columns,
    duplicate_row_number,
    text_or_empty,
    unpack_documents,
    join_decisions,
)
from marketloom.llm.packed import PackedTexts, iter_packed_batches
from marketloom.sources.scratch import Scratch, store

# Approximate size of each side of a tile, measured in signatures or in shingles plus a fixed overhead per text.
_TILE_NODES = 1000
_TILE_SHINGLES, _SHINGLES_PER_TEXT = 300_000, 200
# Skip verifying a pair only if its estimated similarity is this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``. By default that
    is 6 in 100,000 at the threshold and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and self.bands > 0
            and 0 < self.band_size <= 15
        ):
            raise ValueError(f"not a usable setting: {self}")

    @property
    def component_bits(self) -> int:
        """Number of bits kept per signature component so that a band fits in one long."""
        return 63 // self.band_size


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the class), ``class_size`` and ``kept`` per input row.

    Two documents are connected if the weighted Jaccard similarity of their shingles, computed on the full lowercased
    text, meets the threshold. Each connected component is a class, and its row with the smallest id is kept.

    A text shorter than a shingle counts as one shingle. A null or empty text matches no other document. Null ids
    sort last, ties on id are broken by a hash of the text, and rows with the same id and text form one class with
    one row kept. Other columns are ignored. Empty input returns an empty result.
    """
    return _assign_duplicate_classes(docs, similarity).drop(*DOC_KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the one row per class that ``near_duplicate_classes`` keeps, with all columns unchanged."""
    rows = join_decisions(
        docs,
        store(
            _assign_duplicate_classes(docs, similarity)
            .filter("kept")
            .select(*DOC_KEY_COLUMNS)
        ),
    )
    return unpack_documents(
        rows.withColumn("repeat", duplicate_row_number()).filter(col("repeat") == 1)
    )


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with Scratch() as scratch:
        sketches = scratch.store(_compute_sketches(docs, similarity))
        rank_in_bag = row_number().over(Window.partitionBy("bag").orderBy("row"))
        nodes = sketches.withColumn("copy", rank_in_bag).filter(col("copy") == 1)
        nodes = scratch.store(
            nodes.select(
                col("row").alias("node"), *DOC_KEY_COLUMNS, "bag", "weight", "bands"
            )
        )
        roots = _find_component_roots(docs, nodes, similarity, scratch)
        labels = scratch.store(
            _with_component_labels(nodes.select("node", "bag"), roots)
        )
        members = store(
            sketches.join(labels, "bag").select(
                "doc_id", *DOC_KEY_COLUMNS, "row", "label"
            )
        )
    classes = members.groupBy("label").agg(
        F.min("doc_id").alias("class_id"),
        count("*").alias("class_size"),
        F.min(struct(*DOC_KEY_COLUMNS, "row"))["row"].alias("first"),
    )
    is_kept = (col("row") == col("first")).alias("kept")
    return members.join(store(classes), "label").select(
        "doc_id", "class_id", "class_size", is_kept, *DOC_KEY_COLUMNS
    )


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the component root of every node that is connected to a node with a smaller id."""
    buckets = nodes.filter(col("weight") > 0).select(
        "node", posexplode("bands").alias("band", "value")
    )
    buckets = buckets.select("node", xxhash64("band", "value").alias("bucket"))
    shared_buckets = (
        buckets.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    members = scratch.store(buckets.join(scratch.store(shared_buckets), "bucket"))

    bucket_size_totals = members.groupBy("node").agg(F.sum("size").alias("company"))
    candidates = scratch.store(nodes.drop("bag").join(bucket_size_totals, "node"))
    texts = join_decisions(
        docs.select("doc_id", "text"),
        candidates.select("node", "weight", *DOC_KEY_COLUMNS),
    )
    texts = texts.withColumn("repeat", duplicate_row_number()).filter(
        col("repeat") == 1
    )
    texts = scratch.store(
        texts.select("node", "weight", lower("doc.text").alias("text"))
    )

    probes = _build_leader_probes(members, candidates, similarity, scratch)
    edges = _verify_candidates(
        probes, texts.withColumn("group", col("node")), texts, similarity, scratch
    )
    roots = connected_components(edges, scratch)
    class_probes, bucket_probes = _find_unmatched_candidates(
        members, candidates, roots, similarity, scratch
    )
    if class_probes.isEmpty() and bucket_probes.isEmpty():
        return roots
    targets = scratch.store(
        bucket_probes.union(
            _with_component_labels(candidates.select("node"), roots)
        ).join(texts, "node")
    )
    edges = _verify_candidates(
        class_probes.union(bucket_probes), targets, texts, similarity, scratch
    )
    return connected_components(roots.union(edges), scratch)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: PackedTexts) -> pa.Array:
        bags = build_shingle_bags(batch, similarity.shingle_words)
        components = compute_minhash_signatures(
            bags, similarity.bands * similarity.band_size
        ).reshape(-1, similarity.band_size)
        shifts = (
            np.arange(similarity.band_size, dtype=np.uint64) * similarity.component_bits
        )
        bands = (
            (components >> np.uint64(64 - similarity.component_bits) << shifts)
            .sum(axis=1)
            .view(np.int64)
        )
        bands = pa.FixedSizeListArray.from_arrays(bands, similarity.bands).cast(
            pa.list_(pa.int64())
        )
        columns = {
            "high": bags.digests(1),
            "low": bags.digests(2),
            "weight": bags.totals(),
            "bands": bands,
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    @arrow_udf("high long, low long, weight long, bands array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_batch(batch) for batch in iter_packed_batches(texts)]
        )

    rows = limit_arrow_batch_size(docs).select(
        "doc_id", *key_columns(), sketch(lower(text_or_empty())).alias("sketch")
    )
    rows = rows.select("doc_id", *DOC_KEY_COLUMNS, "sketch.*").withColumn(
        "row", monotonically_increasing_id()
    )
    # A text with no words falls back to its document key, so it only matches duplicates of the same row.
    bag = when(col("weight") > 0, struct("high", "low")).otherwise(
        struct(*alias_columns(high=DOC_KEY_COLUMNS[0], low=DOC_KEY_COLUMNS[1]))
    )
    return rows.withColumn("bag", bag).drop("high", "low")


def _with_component_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    """Check whether nodes ``a`` and ``b`` could be near duplicates, based on their sizes and signatures."""
    bits = similarity.component_bits
    threshold = similarity.threshold
    lsb_mask = sum(1 << (bits * i) for i in range(similarity.band_size))
    msb_mask = lsb_mask << (bits - 1)

    def count_mismatches(left: Column, right: Column) -> Column:
        # The addition carries into a component's top bit if and only if one of its lower bits differs.
        return bit_count(
            (
                left.bitwiseXOR(right).bitwiseAND(msb_mask - lsb_mask)
                + (msb_mask - lsb_mask)
            ).bitwiseAND(msb_mask)
        )

    num_hashes = similarity.bands * similarity.band_size
    max_mismatches = num_hashes * (1 - threshold) + _ESTIMATE_MARGIN * math.sqrt(
        num_hashes * threshold * (1 - threshold)
    )
    mismatches = aggregate(
        zip_with("a.bands", "b.bands", count_mismatches), lit(0), lambda acc, x: acc + x
    )
    sizes_close = (
        least("a.weight", "b.weight") / greatest("a.weight", "b.weight") >= threshold
    )
    return sizes_close & (mismatches <= max_mismatches)


def _build_leader_probes(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Pair each ``node`` with the bucket leaders (``group``) it may match. Leaders have the largest total bucket size."""
    scored_members = members.join(candidates.select("node", "company"), "node")
    leaders = scratch.store(
        scored_members.groupBy("bucket").agg(
            F.max(struct("company", "node"))["node"].alias("group")
        )
    )
    pairs = (
        members.join(leaders, "bucket")
        .filter(col("node") != col("group"))
        .select("node", "group")
        .distinct()
    )
    sketches = candidates.select("node", struct("weight", "bands"))
    pairs = pairs.join(sketches.toDF("node", "a"), "node").join(
        sketches.toDF("group", "b"), "group"
    )
    return pairs.filter(_is_candidate_pair(similarity)).select("node", "group")


def _find_unmatched_candidates(
    members: DataFrame,
    candidates: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes outside a bucket's largest class that may match that class, and those that may match each other.

    The ``group`` of each ``node`` is the largest class in the first result and the bucket in the second.
    """
    # Skip buckets of size two: their only pair has already been checked.
    members = scratch.store(
        _with_component_labels(members.filter(col("size") > 2), roots)
    )
    class_sizes = members.groupBy("bucket", "size", "label").count()
    largest_classes = class_sizes.groupBy("bucket", "size").agg(
        F.max(struct("count", "label")).alias("largest")
    )
    unmatched_count = col("size") - col("largest.count")
    is_unmatched = col("label") != col("largest.label")
    rows = members.join(
        scratch.store(largest_classes.filter(unmatched_count > 0).drop("size")),
        "bucket",
    )
    rows = scratch.store(
        rows.join(candidates.select("node", "weight", "bands"), "node")
    )

    def build_probes(
        targets: DataFrame, target_count: Column, group_col: str
    ) -> DataFrame:
        left, right = _tile_for_join(
            rows.filter(is_unmatched),
            unmatched_count / _TILE_NODES,
            targets,
            target_count / _TILE_NODES,
        )
        join_condition = expr(
            "a.bucket = b.bucket AND a.x = b.x AND a.y = b.y AND a.label != b.label"
        )
        probes = left.alias("a").join(
            right.alias("b"),
            join_condition & _is_candidate_pair(similarity),
            "left_semi",
        )
        return scratch.store(
            probes.select("node", col(group_col).alias("group")).distinct()
        )

    return (
        build_probes(rows.filter(~is_unmatched), col("largest.count"), "largest.label"),
        build_probes(rows.filter(is_unmatched), unmatched_count, "bucket"),
    )


def _tile_for_join(
    left: DataFrame, left_blocks: Column, right: DataFrame, right_blocks: Column
) -> tuple[DataFrame, DataFrame]:
    """Hash both sides into blocks and replicate them so each left-right pair lands in exactly one tile (``x``, ``y``)."""

    def assign_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("node"), ceil(num_blocks))

    def explode_blocks(num_blocks: Column) -> Column:
        return explode(sequence(lit(0), ceil(num_blocks) - 1))

    return (
        left.select(
            "*",
            assign_block(left_blocks).alias("x"),
            explode_blocks(right_blocks).alias("y"),
        ),
        right.select(
            "*",
            explode_blocks(left_blocks).alias("x"),
            assign_block(right_blocks).alias("y"),
        ),
    )


def _verify_candidates(
    probes: DataFrame,
    targets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return edges connecting each probe ``node`` to the ``targets`` in its ``group`` that pass the exact Jaccard check."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("host")
        num_probes = len(tile) - tile["host"].to_numpy().sum()
        bags = build_shingle_bags(
            PackedTexts(tile["text"].combine_chunks()), similarity.shingle_words
        )
        scores = weighted_jaccard(
            bags.part(0, num_probes), bags.part(num_probes, len(tile))
        )
        (probe_idx, target_idx), nodes = (
            np.nonzero(scores >= similarity.threshold),
            tile["node"].to_numpy(),
        )
        return pa.table(
            list(
                compute_spanning_edges(nodes[probe_idx], nodes[num_probes + target_idx])
            ),
            names=["node", "root"],
        )

    probe_texts = scratch.store(probes.join(texts, "node"))
    num_blocks = F.sum(col("weight") + _SHINGLES_PER_TEXT) / _TILE_SHINGLES
    probe_blocks, target_blocks = (
        side.groupBy("group").agg(num_blocks.alias(name))
        for side, name in ((probe_texts, "xs"), (targets, "ys"))
    )
    block_counts = scratch.store(probe_blocks.join(target_blocks, "group"))
    left, right = _tile_for_join(
        probe_texts.join(block_counts, "group"),
        col("xs"),
        targets.join(block_counts, "group"),
        col("ys"),
    )
    tiles = left.withColumn("host", lit(False)).unionByName(
        right.withColumn("host", lit(True))
    )
    # Without the repartition, Spark would reuse the join's partitioning and run all tiles of a group in one task.
    return (
        tiles.repartition("group", "x", "y")
        .groupBy("group", "x", "y")
        .applyInArrow(verify_tile, "node long, root long")
    )
