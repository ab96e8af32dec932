"""Parquet sort order and Bloom filter settings for data skipping."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

# Bloom filters can only prune whole row groups, so tables that use them are written with small row groups.
ROWS_PER_GROUP = 100_000


class Layout(NamedTuple):
    """A table's physical layout. Sorting by ``order`` gives each file and page tight min/max statistics. Columns in
    ``searched`` get a Bloom filter per row group instead. If neither is set, rows are written as is.
    """

    order: Sequence[str] = ()
    searched: Sequence[str] = ()

    def write(self, df: DataFrame, path: str, across_files: bool) -> None:
        """Write Parquet, sorted globally if ``across_files``, otherwise within partitions (for incremental writes)."""
        if self.order and across_files:
            # Add a hash to the range key so that a heavily skewed value can be split across files.
            df = df.repartitionByRange(*self.order, xxhash64(*df.columns[:1]))
        writer = (df.sortWithinPartitions(*self.order) if self.order else df).write
        for column in self.searched:
            writer.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
            writer.option(f"parquet.bloom.filter.enabled#{column}", True)
            writer.option(f"parquet.bloom.filter.expected.ndv#{column}", ROWS_PER_GROUP)
        writer.parquet(path)
