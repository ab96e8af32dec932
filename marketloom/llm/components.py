"""Join-based connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from marketloom.sources.scratch import Scratch


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Each edge is directed toward its smaller endpoint. Each iteration hooks all of a
    node's targets onto the smallest one, then repoints the node to its grandparent (pointer jumping), halving long
    chains. This repeats until every node points directly to a root. The edge count never grows, and adjacency lists
    are never collected.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("target"),
    )
    edges = scratch.store(edges.filter(col("node") != col("target")))
    while True:
        parents = scratch.store(
            edges.groupBy("node").agg(F.min("target").alias("parent"))
        )
        hook_edges = edges.join(parents, "node").filter(col("target") != col("parent"))
        hook_edges = hook_edges.select("target", "parent", lit(True)).distinct()
        shortcut_edges = parents.join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        ).select(
            "node",
            coalesce("grandparent", "parent").alias("target"),
            col("grandparent").isNotNull().alias("moved"),
        )
        previous_edges = edges
        edges = scratch.store(shortcut_edges.union(hook_edges))
        scratch.release(previous_edges, parents)
        if edges.filter("moved").isEmpty():
            return edges.select("node", col("target").alias("root"))


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(
            roots, endpoints.ravel(), np.tile(roots[endpoints].min(axis=0), 2)
        )
        roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]
