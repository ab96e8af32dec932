"""Markov attribution by removal effect: the share of journeys that would be lost without a channel.

Journeys define a Markov chain from a start state through channels to an end state. If Q holds the transition
probabilities between channels, the diagonal of the fundamental matrix N = (I - Q)^-1 is the expected number of visits
to a channel, given that it is reached. A journey is expected to visit it ``touches / journeys`` times, so the
probability of reaching it is that ratio divided by the diagonal. A single inverse therefore covers all channels, and
only its diagonal is computed, so a long tail of rare channels does not require a dense matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, least, lit, when

from marketloom.cleaning import Source, clean_tables
from marketloom.functions.arithmetic import to_dollars, total
from marketloom.functions.columns import alias_columns
from marketloom.operators.sequences import with_previous
from marketloom.operators.sparse import inverse_diagonal
from marketloom.operators.standings import with_standings
from marketloom.sources.scratch import store


def _count_transitions(orders: DataFrame) -> DataFrame:
    """Count transitions from ``previous`` to ``channel``; ``previous`` is null at the start of a journey."""
    sort_cols = ("transaction_date", "transaction_id", "referral_source")
    return (
        with_previous(
            orders.select("customer_id", *sort_cols, "net_revenue"),
            "customer_id",
            sort_cols,
            "referral_source",
        )
        .groupBy("previous", col("referral_source").alias("channel"))
        .agg(*alias_columns(steps=count("*"), revenue=F.sum("net_revenue")))
    )


def _aggregate_channel_totals(transitions: DataFrame) -> DataFrame:
    """Return ``touches`` per channel, with total ``journeys`` and revenue across all channels."""
    journey_starts = total(when(isnull("previous"), col("steps")))
    channels = transitions.groupBy("channel").agg(
        *alias_columns(
            touches=F.sum("steps"), started=journey_starts, revenue=total("revenue")
        )
    )
    return with_standings(
        channels, totals={"journeys": "started", "all_revenue": "revenue"}
    )


def markov_channel_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute total revenue to channels in proportion to the probability that a journey visits each one."""
    transitions = store(_count_transitions(clean_tables(spark, source).orders))
    channels = store(_aggregate_channel_totals(transitions))
    identity = channels.select(
        *alias_columns(row="channel", column="channel", value=lit(1.0))
    )
    edges = transitions.join(
        channels.select(*alias_columns(previous="channel", departures="touches")),
        "previous",
    )
    minus_q = edges.select(
        *alias_columns(
            row="previous", column="channel", value=-col("steps") / col("departures")
        )
    )
    visits = inverse_diagonal(identity.unionByName(minus_q)).withColumnRenamed(
        "row", "channel"
    )

    visit_probability = least(
        col("touches") / col("journeys") / col("diagonal"), lit(1.0)
    )
    effects = channels.join(visits, "channel").withColumn(
        "removal_effect", visit_probability
    )
    share = col("removal_effect") / col("all_effects")
    attribution_cols = alias_columns(
        attribution_share=share, attributed_revenue=share * to_dollars("all_revenue")
    )
    return (
        with_standings(effects, totals={"all_effects": "removal_effect"})
        .select("channel", "touches", "removal_effect", *attribution_cols)
        .orderBy(desc("removal_effect"), "channel")
    )
