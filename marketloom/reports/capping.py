"""Email frequency capping: enforce monthly caps and a minimum gap between sends.

Each decision depends on the earlier ones, so a customer's sends are collected into an array and folded in time order.
To keep a hot customer (say, a third of all sends) from overloading one task, their fold covers only *candidates*:
sends that could be allowed under some history. All their sends are then evaluated in parallel against the resulting
short list of allowed sends.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    datediff,
    explode,
    floor,
    get,
    inline_outer,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    when,
)

from marketloom.cleaning import clean_tables
from marketloom.functions.columns import alias_columns
from marketloom.functions.dates import month_number, utc_day
from marketloom.operators.skew import (
    repartition_by_keys,
    is_hot_key,
    estimate_num_partitions,
)
from marketloom.operators.summaries import union_by_name
from marketloom.sources.recipients import read_recipients
from marketloom.sources.scratch import store

# Maximum emails per month, by customer lifecycle stage.
MONTHLY_CAPS = {"New": 8, "Disengaged": 1, "At-Risk": 3, "VIP": 4, "Active": 6}
# Stage thresholds, in days since signup, the last open and the last order respectively.
NEW_DAYS = 90
DISENGAGED_DAYS = 90
AT_RISK_DAYS = 60
VIP_SEGMENT = "High Value"

_PHASES = 256
_MICROSECONDS_PER_HOUR = 3_600_000_000


def email_frequency_capping(
    spark: SparkSession,
    data_dir: str,
    min_gap_hours: float = 48,
    caps: Mapping[str, int] | None = None,
) -> DataFrame:
    """Label every non-holdout email as 'allowed', 'no_consent', 'over_cap' or 'too_soon'.

    The cap depends on the customer's lifecycle stage on the send date; ``caps`` overrides ``MONTHLY_CAPS`` by stage.
    Only allowed sends count towards the cap and the gap. Days and months are in UTC, and sends to customers missing
    from the customer master are excluded.
    """
    gap_micros = round(min_gap_hours * _MICROSECONDS_PER_HOUR)
    caps, tables = {**MONTHLY_CAPS, **(caps or {})}, clean_tables(spark, data_dir)
    mailed = read_recipients(spark, data_dir).filter("NOT held_out")
    sends = store(
        mailed.select(
            "send_id", "customer_id", "sent_at", utc_day("opened_at").alias("opened_on")
        )
    )
    day = utc_day("sent_at")
    sends = sends.withColumns(
        {"at": unix_micros("sent_at"), "day": day, "month": month_number(day)}
    )
    order_days = _get_order_days(tables.orders, sends)
    # This threshold limits each collected array to a small fraction of a partition, whose size is fixed.
    is_hot = is_hot_key(sends, "customer_id", 4 * estimate_num_partitions(sends))

    def apply_caps(customer_filter: Column, *events: DataFrame) -> DataFrame:
        return _apply_frequency_caps(
            union_by_name([*events, order_days.filter(customer_filter)]),
            tables.customers.filter(customer_filter),
            caps,
            gap_micros,
        )

    regular_sends = sends.filter(~is_hot).select(
        "customer_id", "opened_on", when(isnotnull("at"), _send_struct()).alias("send")
    )
    regular_sends = apply_caps(~is_hot, regular_sends)

    hot_sends = sends.filter(is_hot & isnotnull("at"))
    hot_opens = sends.filter(is_hot).select("customer_id", "opened_on").distinct()
    # The first send of each day is always a candidate, so the result has a stage for every send date.
    daily_state = apply_caps(
        is_hot,
        _select_candidate_sends(hot_sends, gap_micros, max(caps.values())),
        hot_opens,
    ).drop("at", "send_id", "month")
    hot_sends = hot_sends.join(
        store(daily_state.dropDuplicates(["customer_id", "day"])),
        ["customer_id", "day"],
    )

    sent_at = timestamp_micros("at").alias("sent_at")
    columns = [
        "send_id",
        "customer_id",
        sent_at,
        "stage",
        "monthly_cap",
        _capping_decision().alias("decision"),
    ]
    return union_by_name(df.select(*columns) for df in (regular_sends, hot_sends))


def _send_struct() -> Column:
    """Build a struct of the send fields needed for capping, which sorts by send time."""
    return struct("at", "send_id", "day", "month")


def _get_order_days(orders: DataFrame, sends: DataFrame) -> DataFrame:
    """Return each customer's distinct order dates within the range that can affect a send's lifecycle stage."""
    first_day, last_day = sends.agg(
        F.min(unix_date("day")), F.max(unix_date("day"))
    ).first()
    in_range = unix_date("transaction_date").between(
        (first_day or 0) - AT_RISK_DAYS, last_day or 0
    )
    return store(
        orders.filter(in_range)
        .select("customer_id", *alias_columns(ordered_on="transaction_date"))
        .distinct()
    )


def _lifecycle_stage(day: Column) -> Column:
    """Derive the stage on ``day`` from the customer record and the ``sends``, ``opened`` and ``ordered`` arrays."""
    last_opened, last_ordered = (
        array_max(F.filter(column, lambda d: d < day))
        for column in ("opened", "ordered")
    )
    first_sent = get("sends", 0)["day"]
    return (
        when(datediff(day, "signup_date") <= NEW_DAYS, "New")
        .when(
            datediff(day, coalesce(last_opened, first_sent)) >= DISENGAGED_DAYS,
            "Disengaged",
        )
        .when(
            coalesce(datediff(day, last_ordered) >= AT_RISK_DAYS, lit(True)), "At-Risk"
        )
        .when(col("customer_segment") == VIP_SEGMENT, "VIP")
        .otherwise("Active")
    )


def _apply_frequency_caps(
    events: DataFrame, customers: DataFrame, caps: Mapping[str, int], gap_micros: int
) -> DataFrame:
    """Return each ``send`` event of a known customer with its stage, its cap and the customer's ``allowed`` sends.

    ``allowed`` is sorted by time and never exceeds the largest cap in any month. The arrays of open and order dates
    hold at most one entry per day.
    """
    cap_by_stage = map_from_arrays(lit(list(caps)), lit(list(caps.values())))

    def append_if_allowed(allowed: Column, send_with_stage: Column) -> Column:
        send = send_with_stage["send"]
        cap = cap_by_stage[send_with_stage["stage"]]
        too_soon = send["at"] - get(allowed, size(allowed) - 1)["at"] < gap_micros
        over_cap = (cap <= 0) | (
            get(allowed, size(allowed) - cap)["month"] == send["month"]
        )
        return when(too_soon | over_cap, allowed).otherwise(array_append(allowed, send))

    activity_days = alias_columns(
        opened=collect_set("opened_on"), ordered=collect_set("ordered_on")
    )
    histories = repartition_by_keys(events, "customer_id").groupBy("customer_id")
    histories = histories.agg(
        sort_array(collect_list("send")).alias("sends"), *activity_days
    ).filter(size("sends") > 0)
    sends_with_stage = transform(
        "sends",
        lambda send: struct(
            *alias_columns(send=send, stage=_lifecycle_stage(send["day"]))
        ),
    )
    enriched = histories.join(customers, "customer_id").withColumn(
        "staged", sends_with_stage
    )
    enriched = enriched.withColumn(
        "allowed", aggregate("staged", F.slice("sends", 1, 0), append_if_allowed)
    )
    customer_columns = ["customer_id", "email_opt_in", "allowed"]
    sends = enriched.select(*customer_columns, inline_outer("staged"))
    return sends.select(
        *customer_columns,
        "send.*",
        "stage",
        cap_by_stage[col("stage")].alias("monthly_cap"),
    )


def _capping_decision() -> Column:
    """Classify a send against its customer's ``allowed`` sends.

    A send is over the cap if it comes after the send that reached the cap in the same month.
    """
    cap = col("monthly_cap")
    month_start_pos = array_position("allowed.month", col("month")).cast("int")
    send_at_cap = get("allowed", month_start_pos + cap - 2)
    return (
        when(~col("email_opt_in"), "no_consent")
        .when(
            (cap <= 0)
            | ((send_at_cap["month"] == col("month")) & (send_at_cap < _send_struct())),
            "over_cap",
        )
        .when(array_contains("allowed", _send_struct()), "allowed")
        .otherwise("too_soon")
    )


def _select_candidate_sends(
    sends: DataFrame, gap_micros: int, max_cap: int
) -> DataFrame:
    """Return a superset of each customer's allowed sends, whose size is bounded by the date range.

    An allowed send is either the first of its day or the first after the minimum gap since another has elapsed.
    Time is split into gap-length periods, and each period into phases. The first send at least one gap after another
    is then either in the same phase of the next period or the first in a later phase, so each phase's candidates
    can be computed independently.
    """
    send = _send_struct()
    if gap_micros <= 0:
        ranked = sends.withColumn(
            "place",
            row_number().over(Window.partitionBy("customer_id", "day").orderBy(send)),
        )
        return ranked.filter(col("place") <= max_cap).select(
            "customer_id", send.alias("send")
        )

    def time_bucket(ts: Column) -> Column:
        return array(
            *(
                ts - pmod(ts, lit(interval))
                for interval in (gap_micros, 24 * _MICROSECONDS_PER_HOUR)
            )
        )

    def add_if_candidate(state: Column, current_send: Column) -> Column:
        ts = current_send["at"]
        is_candidate = (get(state["due"], 0) <= ts) | ~time_bucket(ts).eqNullSafe(
            time_bucket(get(state["found"], 0)["at"])
        )
        gap_ends = array_append(
            F.filter(state["due"], lambda gap_end: gap_end > ts), ts + gap_micros
        )
        next_state = struct(
            *alias_columns(
                due=gap_ends, found=array_prepend(state["found"], current_send)
            )
        )
        return when(is_candidate, next_state).otherwise(state)

    deduplicated = sends.groupBy("customer_id", "at").agg(F.min(send).alias("send"))
    phase = floor(pmod("at", lit(gap_micros)) / gap_micros * _PHASES).alias("phase")
    by_phase = deduplicated.groupBy("customer_id", phase).agg(
        sort_array(collect_list("send")).alias("sends")
    )
    initial_state = struct(
        *alias_columns(due=array().cast("array<long>"), found=F.slice("sends", 1, 0))
    )
    return by_phase.select(
        "customer_id",
        explode(aggregate("sends", initial_state, add_if_candidate)["found"]).alias(
            "send"
        ),
    )
