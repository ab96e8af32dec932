"""Test skew-safe operators for correctness and even distribution of hot keys across partitions."""

import random
import statistics
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id, when
from marketloom.operators.dedup import deduplicate_by_key, nulls_highest_precedence
from marketloom.operators.skew import lookup
from marketloom.operators.summaries import create_dataframe
from tests.compare import collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def events():
    """Return skewed (key, step, value) rows: half share one hot key, and most of those are duplicates of one row."""
    rng = random.Random(0)
    steps = [None, *range(30)]
    key_steps = [("hot", 7)] * 700 + [("hot", rng.choice(steps)) for _ in range(300)]
    key_steps += [
        (f"{rng.choice('az')}{rng.randrange(150)}", rng.choice(steps))
        for _ in range(1000)
    ]
    rng.shuffle(key_steps)
    return [(key, step, (step or 0) * 37 % 101 - 50) for key, step in key_steps]


@pytest.fixture
def frame(spark, events):
    return create_dataframe(
        spark, events, "key string, step int, value bigint"
    ).repartition(8)


def group_sorted_events(events):
    sorted_events = sorted(
        events, key=lambda row: (row[0], row[1] is None, row[1] or 0)
    )
    return [list(rows) for _, rows in groupby(sorted_events, key=lambda row: row[0])]


def largest_partition_share(df):
    partition_sizes = Counter(
        row[-1]
        for row in collect_rows(df.withColumn("partition", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, frame, how):
    events_df = frame.withColumn("key", when(~col("key").startswith("z"), col("key")))
    lookup_df = create_dataframe(
        spark,
        [("hot", 1), ("a1", 2), ("unused", 3), (None, 4)],
        "key string, found int",
    )
    assert Counter(collect_rows(lookup(events_df, lookup_df, "key", how))) == Counter(
        collect_rows(events_df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_lookup_distributes_hot_key_across_partitions(frame, hot_key):
    events_df = frame.replace({"hot": hot_key}, subset="key")
    lookup_df = frame.groupBy("key").count()
    assert largest_partition_share(events_df.join(lookup_df, "key", "left")) >= 0.5
    assert largest_partition_share(lookup(events_df, lookup_df, "key", "left")) < 0.33


def test_deduplicate_by_key_compares_lexicographically_with_nulls_highest(spark):
    rows = [("a", "10"), ("a", "9"), ("b", "9"), ("b", None), (None, "1"), (None, "1")]
    deduped_df = deduplicate_by_key(
        create_dataframe(spark, rows, "key string, sent string"),
        ["key"],
        nulls_highest_precedence("sent"),
    )
    assert Counter(collect_rows(deduped_df)) == Counter(
        [("a", "9"), ("b", None), (None, "1")]
    )
