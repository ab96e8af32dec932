"""Mixing sources to target weights by weighted fair queueing, in built-in functions.

Every source is a queue of its documents in shuffled order, repeated for some epochs. A document's virtual finish
time is the words of its queue up to and including it, divided by the source's target. Serving all queues in the
order of these times keeps every stretch of the result close to the target proportions, and the result is cut off
where it would exceed the budget.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    format_string,
    least,
    lit,
    monotonically_increasing_id,
    regexp_substr,
    sequence,
    when,
    xxhash64,
)

from marketloom.llm.documents import (
    DOC_KEY_COLUMNS,
    key_columns,
    duplicate_row_number,
    unpack_documents,
    join_decisions,
    word_count,
)
from marketloom.llm.running import with_running_totals
from marketloom.sources.scratch import store


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``sizes`` has a row per input row, and ``schedule`` one for each time that a row is taken."""

    docs: DataFrame
    sizes: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Per input row: its size, its source's size and target, and the ``copies`` and words ``taken`` of it."""
        used = self.schedule.groupBy("row").agg(
            F.sum("words").alias("taken"), count("*").alias("copies")
        )
        rows = self.sizes.join(used, "row", "left").fillna({"taken": 0, "copies": 0})
        return rows.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )

    def documents(self) -> DataFrame:
        """The mixed corpus: the input columns once per copy taken, its ``epoch`` and its ``position`` in the mix.

        Both count from 0 and replace input columns of these names.
        """
        turns = self.schedule.select(
            *DOC_KEY_COLUMNS,
            col("source").alias("queue"),
            "size",
            "words",
            "epoch",
            "position",
        )
        once = join_decisions(self.docs, turns.select(*DOC_KEY_COLUMNS).distinct())
        once = once.withColumn("repeat", duplicate_row_number("doc.source")).filter(
            col("repeat") == 1
        )
        rows = once.join(turns.hint("shuffle_hash"), DOC_KEY_COLUMNS).filter(
            col("queue").eqNullSafe(col("doc.source"))
        )
        first_words = regexp_substr(
            "doc.text", format_string(r"\A(?:\s*+\S++){%d}+", "words")
        )
        text = when(col("words") < col("size"), first_words).otherwise(col("doc.text"))
        return unpack_documents(
            rows, text=text, epoch=col("epoch"), position=col("position")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    to_the_word: bool = False,
) -> MixPlan:
    """Plan a mix of ``budget`` words, by default as many as ``docs`` has, from its ``source`` column.

    ``weights`` has the columns ``source`` and ``weight``. The budget is shared by weight, but no source is asked for
    more than ``max_epochs`` times its size; what it cannot give is shared among the others in the same way.
    Documents are taken whole, so a source misses its target by less than one of them. With ``to_the_word``, the last
    copy of each source ends where its target does. The plan depends on ``seed``, not on the order of the input.

    A null source is a source like any other. A source without a positive weight gives nothing, and repeated weights
    add up. Null and empty texts have size 0 and are never taken; very long ones count in full. Null and repeated ids
    are allowed, each row is queued by itself, and ties in time go to the lower id. Other columns play no part.
    No rows give an empty mix.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    row = monotonically_increasing_id().alias("row")
    sizes = store(
        docs.select(row, "doc_id", *key_columns(), "source", word_count().alias("size"))
    )
    sources = store(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    sizes = store(
        _join_on_source(
            sizes, store(_compute_source_targets(sources, weights, budget, max_epochs))
        )
    )
    return MixPlan(
        docs, sizes, _build_schedule(sizes, budget, max_epochs, seed, to_the_word)
    )


def _join_on_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    table = table.withColumnRenamed("source", "_source")
    return rows.join(table, col("source").eqNullSafe(col("_source")), "left").drop(
        "_source"
    )


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = _join_on_source(sources, weights).fillna({"weight": 0.0})
    weight = col("weight")
    cap = col("source_size") * max_epochs
    giving = sources.filter(weight > 0)
    capacity = giving.agg(F.sum(cap)).first()[0] or 0
    # Take the sources that would run dry last first. If all after some source give their whole cap, the rest of the
    # budget fixes the words per unit of weight. Each such guess is too low, except the right one.
    lasting = with_running_totals(
        giving, [(cap / weight).desc(), "source"], {"caps": cap, "weights": weight}
    )
    per_weight = (
        lasting.agg(
            F.max((col("caps") + (budget - capacity)) / col("weights"))
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        least(cap.cast("double"), weight * per_weight).alias("target"),
    )


def _build_schedule(
    sizes: DataFrame, budget: int, max_epochs: int, seed: int, to_the_word: bool
) -> DataFrame:
    size = col("size")
    target = col("target")
    words = col("words")
    queued = sizes.filter((size > 0) & (target > 0)).drop("doc_id")
    queued = with_running_totals(
        queued,
        [xxhash64(*DOC_KEY_COLUMNS, lit(seed)), *DOC_KEY_COLUMNS, "row"],
        {"queued": size},
        "source",
    )
    turns = queued.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
    start = col("epoch") * col("source_size") + col("queued") - size
    # A queue ends with the document that reaches its target, and does not fill in for one held up by a long document.
    turns = turns.filter(start < target)
    turns = turns.withColumn(
        "words", least(size, ceil(target) - start) if to_the_word else size
    )
    turns = turns.select(
        "row",
        *DOC_KEY_COLUMNS,
        "source",
        "size",
        "words",
        "epoch",
        ((start + words) / target).alias("finish"),
    )

    served = with_running_totals(
        turns,
        ["finish", *DOC_KEY_COLUMNS, "source"],
        {"served": words, "turns": lit(1)},
    )
    room = budget - (col("served") - words)
    within_budget = served.filter(room > 0 if to_the_word else room >= words)
    return within_budget.withColumns(
        {"words": least(words, room), "position": col("turns") - 1}
    )
