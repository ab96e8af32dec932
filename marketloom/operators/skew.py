"""Balance tasks under data skew, even when one key, such as a guest account, has a third of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from marketloom.functions.columns import ColumnOrName

_SALT, _MATCHED = "_salt", "_matched"
# Salts are hash-partitioned, so several are needed per partition to balance the load.
_SALTS_PER_PARTITION = 8

# Sample size for hot key detection: input bytes per shuffle partition, subject to a minimum sampling fraction.
_SAMPLE_BYTES_PER_PARTITION = 32 << 10
_MIN_SAMPLE_FRACTION = 1e-4

_HASH_JOIN_PARTITION_BYTES = 32 << 20
# Rows take about 50 times as much space in an aggregation's hash table as in Parquet.
_TARGET_PARTITION_BYTES = 4 << 20


def is_hot_key(rows: DataFrame, key: ColumnOrName, min_partitions: int = 1) -> Column:
    """Return a predicate for keys that would each fill at least half a shuffle partition (at most two per partition).

    Hot keys are estimated from a sample. The estimate affects only how work is distributed, never the result.
    Set ``min_partitions`` if the rows will be shuffled to more partitions than the session's setting.
    """
    # Hashing handles keys of any type, including null, uniformly.
    num_partitions = max(get_shuffle_partitions(rows), min_partitions)
    key_hash = xxhash64(key)
    hashes = rows.select(key_hash.alias("hash"))
    fraction = (
        num_partitions * _SAMPLE_BYTES_PER_PARTITION / max(estimated_bytes(hashes), 1)
    )
    sample = hashes.sample(min(max(fraction, _MIN_SAMPLE_FRACTION), 1.0), seed=0)
    # The rollup adds a grand total row with the sample size, which sorts first.
    top_counts = (
        sample.rollup("hash")
        .count()
        .orderBy(desc("count"), "hash")
        .take(2 * num_partitions + 1)
    )
    return key_hash.isin(
        [
            value
            for value, count in top_counts[1:]
            if 2 * num_partitions * count >= top_counts[0]["count"]
        ]
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key. ``how`` can be any join type except full outer.

    A table within the session's broadcast threshold is left to Spark to broadcast. For a larger one, hot keys,
    including null, are salted across all partitions, and only their lookup rows are replicated.
    Adaptive query execution cannot handle this skew when the table is the direct output of an aggregation.

    Hot keys are detected by sampling ``rows``. Pass ``sample_from`` if ``rows`` is expensive to recompute.
    """
    if dict(rows.dtypes)[key] != dict(table.dtypes)[key]:
        raise TypeError(
            f"{key} must have the same type on both sides, or its hashes differ"
        )
    if fits_broadcast(table):
        return rows.join(table, key, how)
    is_hot = is_hot_key(rows if sample_from is None else sample_from, key)
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows)
    # Including the input partition ID spreads out even identical rows. Unlike a random salt, the hash is
    # deterministic across task retries.
    row_hash = xxhash64(
        spark_partition_id(), *[name for name in rows.columns if name != key][:1]
    )
    salt = when(is_hot, pmod(row_hash, num_salts).cast("int")).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = rows.withColumns({_SALT: salt, _MATCHED: lit(True)})
    joined = salted.join(table.withColumn(_SALT, all_salts), [key, _SALT], how)
    if how == "right":
        # A hot key exists on the left side, so drop the replicas of its lookup row that only appear unmatched.
        joined = joined.filter(
            isnotnull(_MATCHED) | ~is_hot | (isnull(key) & (col(_SALT) == 0))
        )
    return joined.drop(_SALT, _MATCHED)


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partition count needed to use every core and meet the target source bytes per partition."""
    spark = rows.sparkSession
    unknown_size = spark._jconf.defaultSizeInBytes()
    source_sizes = _source_bytes(rows)
    shuffle_partitions = get_shuffle_partitions(rows)
    if max(source_sizes) >= unknown_size:
        return shuffle_partitions
    return max(
        sum(source_sizes) // _TARGET_PARTITION_BYTES,
        min(spark.sparkContext.defaultParallelism, shuffle_partitions),
    )


def repartition_by_keys(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition before grouping by nearly unique ``keys``, to bound memory use per task.

    Otherwise Spark partially aggregates each input split, holding all its rows in memory for almost no reduction.
    """
    return rows.repartition(estimate_num_partitions(rows), *keys)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to decide whether to broadcast."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast threshold."""
    return estimated_bytes(rows) <= _get_broadcast_threshold(rows)


def fits_hash_join(table: DataFrame) -> bool:
    """Return whether a table is too large to broadcast but small enough per partition for a shuffled hash join."""
    return not fits_broadcast(table) and estimated_bytes(
        table
    ) <= _HASH_JOIN_PARTITION_BYTES * get_shuffle_partitions(table)


def reads_only_small_tables(rows: DataFrame) -> bool:
    """Return whether every source of ``rows`` is within the session's broadcast threshold."""
    return max(_source_bytes(rows)) <= _get_broadcast_threshold(rows)


def _source_bytes(rows: DataFrame) -> list[int]:
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    ]


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.numShufflePartitions()
