"""Helpers for running streaming queries that write to stored tables.

A job processes a staging table's new files and then stops, so it can be scheduled as often as needed;
``keep_running`` makes it wait for more files instead. Checkpoints are stored in the output folder, so rerunning
a job with the same folder resumes it. No watermarks are used, because late data must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketloom.sources.stored import StoredTable


def run_stream(
    df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], object],
    keep_running: bool,
) -> None:
    """Update ``table`` by calling ``write_batch`` with each micro-batch's new or changed rows and its batch ID.

    Spark may replay the last batch after a restart, so ``write_batch`` must be idempotent.
    """
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{table.location.path}_progress")
    )
    query = (writer if keep_running else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        # No files have arrived yet. Write an empty batch so that readers still get a table with the right schema.
        write_batch(
            df.sparkSession.range(0)
            .select(lit(None).cast(df.schema).alias("row"))
            .select("row.*"),
            -1,
        )


def append_idempotent(table: StoredTable, df: DataFrame, batch: int) -> None:
    """Append a batch unless it was already committed. The batch ID is committed atomically with the rows."""
    if not table.exists() or table.notes()["batch"] < batch:
        table.append(df, batch=batch)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse within a ``with`` block and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
