"""Compute the diagonal of a sparse matrix's inverse without densifying the matrix.

Low-degree nodes are eliminated in batches using joins: each adds a correction to every pair of its neighbours
(the Schur complement). Only the remaining well-connected core is inverted, in a single task. Back substitution then
recovers an eliminated node's inverse entries from the inverse on those same pairs (Takahashi's equations).
A core too large for one task stays sparse and is inverted by iterative joins (the Neumann series).
Rows are never swapped and the series is run until it converges, which is safe for diagonally dominant matrices.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    get,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zip_with,
)

from marketloom.functions.columns import alias_columns
from marketloom.operators.skew import get_shuffle_partitions
from marketloom.operators.summaries import union_by_name
from marketloom.sources.scratch import Scratch, store

# Elimination stops when the core is small enough to invert quickly, or every node exceeds the neighbour limit.
SMALL_CORE = 1000
MAX_NEIGHBOURS = 32
# Maximum number of nodes to invert in a single task: 512 MB of doubles.
MAX_CORE = 8000
# A larger core is solved for about this many columns per pass, packed into blocks for the joins.
COLUMNS_PER_PASS = 2048
_COLUMNS_PER_BLOCK = 32
# Convergence threshold: the series starts with terms of 1 and stops when all are below this.
_TOLERANCE = 1e-14


def inverse_diagonal(entries: DataFrame) -> DataFrame:
    """Return the inverse's ``diagonal`` per ``row``, given ``row``, ``column`` and ``value`` entries.

    Duplicate entries are summed. Row and column labels can be any non-null values, and every node must have a
    diagonal entry.
    """
    transposed_zeros = entries.select(
        *alias_columns(row="column", column="row", value=lit(0.0))
    )
    with Scratch() as scratch:
        matrix, steps = scratch.store(_sum_matrices(entries, transposed_zeros)), []
        while (size := matrix.where("row = column").count()) > SMALL_CORE:
            pivots = scratch.store(_select_pivots(matrix))
            if pivots.isEmpty():
                break
            steps.append(scratch.store(_build_neighbour_pairs(matrix, pivots)))
            matrix = scratch.store(_eliminate_pivots(matrix, pivots, steps[-1]))
        inverse = scratch.store(
            _invert_core(matrix)
            if size <= MAX_CORE
            else _invert_by_neumann_series(matrix, size, scratch)
        )
        for pairs in reversed(steps):
            inverse = scratch.store(
                union_by_name([inverse, _back_substitute(inverse, pairs)])
            )
        return store(
            inverse.where("row = column").select("row", col("value").alias("diagonal"))
        )


def _sum_matrices(*parts: DataFrame) -> DataFrame:
    return (
        union_by_name(parts).groupBy("row", "column").agg(F.sum("value").alias("value"))
    )


def _select_pivots(matrix: DataFrame) -> DataFrame:
    """Select an independent set of low-degree nodes, each with the minimum degree in its neighbourhood."""
    ranks = matrix.groupBy("column").agg(
        struct(count("*").alias("cells"), xxhash64("column"), "column")
    )
    min_ranks = (
        matrix.join(ranks.toDF("column", "rank"), "column")
        .groupBy("row")
        .agg(F.min("rank").alias("least"))
    )
    return min_ranks.where(
        (col("least.column") == col("row")) & (col("least.cells") <= MAX_NEIGHBOURS + 1)
    )


def _build_neighbour_pairs(matrix: DataFrame, pivots: DataFrame) -> DataFrame:
    """Build all pairs ``a``, ``b`` of each ``pivot`` and its neighbours, with their entries to and from the pivot."""
    pivot_nodes = pivots.select(col("row").alias("pivot"))
    outgoing = matrix.toDF("pivot", "node", "out")
    incoming = matrix.toDF("node", "pivot", "back")
    edges = outgoing.join(pivot_nodes, "pivot").join(incoming, ["pivot", "node"])
    diagonal = F.max(when(col("node") == col("pivot"), col("out")))
    adjacency = edges.groupBy("pivot").agg(
        *alias_columns(own=diagonal, links=collect_list(struct("node", "out", "back")))
    )
    pairs = adjacency.select(
        "pivot", "own", explode("links").alias("a"), explode("links").alias("b")
    )
    return pairs.select("*", *alias_columns(row="a.node", column="b.node"))


def _eliminate_pivots(
    matrix: DataFrame, pivots: DataFrame, pairs: DataFrame
) -> DataFrame:
    corrections = pairs.select(
        "row", "column", (-col("a.back") * col("b.out") / col("own")).alias("value")
    )
    pivot_nodes = pivots.select("row")
    return (
        _sum_matrices(matrix, corrections)
        .join(pivot_nodes.toDF("column"), "column", "left_anti")
        .join(pivot_nodes, "row", "left_anti")
    )


def _invert_core(matrix: DataFrame) -> DataFrame:
    """Invert the matrix in a single task, returning only the entries in its sparsity pattern."""

    def invert(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = pd.Index(sorted(set(pdf["row"])))
        indices = nodes.get_indexer(pdf["row"]), nodes.get_indexer(pdf["column"])
        dense = np.zeros((len(nodes), len(nodes)))
        dense[indices] = pdf["value"]
        return pdf.assign(value=np.linalg.inv(dense)[indices])

    return matrix.groupBy().applyInPandas(invert, matrix.schema)


def _invert_by_neumann_series(
    matrix: DataFrame, size: int, scratch: Scratch
) -> DataFrame:
    """Compute the same entries as ``_invert_core`` for a matrix of any size.

    With D the diagonal and M = I - A / D the iteration matrix, the inverse is (I + M + M^2 + ...) / D.
    """
    diagonal = matrix.where("row = column").select(
        *alias_columns(node="row", own="value")
    )
    iteration_matrix = matrix.where("row != column AND value != 0").join(
        diagonal.toDF("row", "own"), "row"
    )
    iteration_matrix = scratch.store(
        iteration_matrix.select(
            "row", *alias_columns(node="column", weight=-col("value") / col("own"))
        )
    )
    num_passes = math.ceil(size / COLUMNS_PER_PASS)
    index = row_number().over(Window.partitionBy("turn").orderBy("node")) - 1
    targets = diagonal.withColumn("turn", pmod(xxhash64("node"), lit(num_passes)))
    targets = scratch.store(
        targets.select(
            "*",
            *alias_columns(
                bundle=floor(index / _COLUMNS_PER_BLOCK),
                slot=index % _COLUMNS_PER_BLOCK,
            ),
        )
    )

    parts = []
    for pass_index in range(num_passes):
        pass_targets = targets.where(col("turn") == pass_index)
        entries = matrix.join(
            pass_targets.withColumnRenamed("node", "column"), "column"
        )
        with Scratch() as pass_scratch:
            entries = entries.join(
                _sum_matrix_powers(iteration_matrix, pass_targets, pass_scratch),
                ["row", "bundle"],
                "left",
            )
            value = coalesce(get("sums", "slot"), lit(0.0)) / col("own")
            parts.append(
                scratch.store(entries.select("row", "column", value.alias("value")))
            )
    return union_by_name(parts)


def _sum_matrix_powers(
    iteration_matrix: DataFrame, targets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Sum the iteration matrix's powers per ``row`` and column block (``bundle``). ``sums`` has one value per slot."""
    slots = range(_COLUMNS_PER_BLOCK)
    unit_vector = array(*((col("slot") == slot).cast("double") for slot in slots))
    next_terms = array(*(F.sum(col("weight") * col("terms")[slot]) for slot in slots))
    previous_sums = array(
        *(F.sum(coalesce(col("sums")[slot], lit(0.0))) for slot in slots)
    )
    updated_sums = zip_with("sums", "terms", lambda acc, term: acc + term)
    exceeds_tolerance = exists("terms", lambda term: F.abs(term) > _TOLERANCE)

    state = scratch.store(
        targets.select(
            "node", "bundle", *alias_columns(terms=unit_vector, sums=unit_vector)
        )
    )
    while not state.where(exceeds_tolerance).isEmpty():
        # The join fans out, so repartition even a small state across all tasks.
        contributions = (
            state.drop("sums")
            .repartition(get_shuffle_partitions(state), "bundle")
            .join(iteration_matrix, "node")
            .drop("node")
        )
        partial_sums = state.withColumnRenamed("node", "row").withColumn(
            "weight", lit(0.0)
        )
        grouped = partial_sums.unionByName(
            contributions, allowMissingColumns=True
        ).groupBy(col("row").alias("node"), "bundle")
        previous_state = state
        state = scratch.store(
            grouped.agg(
                *alias_columns(terms=next_terms, sums=previous_sums)
            ).withColumn("sums", updated_sums)
        )
        scratch.release(previous_state)
    return state.select(col("node").alias("row"), "bundle", "sums")


def _back_substitute(inverse: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the inverse entries in the pivots' rows and columns from those of their neighbour pairs."""
    upper_factor = col("a.out") / col("own")
    lower_factor = col("b.back") / col("own")
    inverse_value = col("value")
    entries = [
        ("pivot", "column", -upper_factor * inverse_value),
        ("row", "pivot", -inverse_value * lower_factor),
        ("pivot", "pivot", upper_factor * inverse_value * lower_factor),
    ]
    terms = array(
        *(
            struct(*alias_columns(row=row, column=column, value=value))
            for row, column, value in entries
        )
    )
    pivot_reciprocals = pairs.where("row = pivot AND column = pivot").select(
        "row", "column", (1 / col("own")).alias("value")
    )
    return _sum_matrices(
        pairs.join(inverse, ["row", "column"]).select(inline(terms)), pivot_reciprocals
    )
