"""The whole run: staging tables to clean tables, their profiles and the 47 standard reports."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from copy import copy
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from marketloom.cleaning import DEFAULT_AS_OF, CleaningRules, CleanTables, all_rules
from marketloom.operators.summaries import create_dataframe
from marketloom.plans.clean_layer import store_reconciled
from marketloom.plans.updates import UpdatedTable
from marketloom.quality import profiles
from marketloom.quality.quarantine import store_delivery_quarantine, store_quarantine
from marketloom.reports import (
    ads,
    attribution,
    campaigns,
    channels,
    cohorts,
    customers,
    discounts,
    fatigue,
    journeys,
    segments,
    trends,
)
from marketloom.reports.buyers import bucket_by_customer, with_buyer_totals
from marketloom.session import run_concurrently
from marketloom.sources.scratch import Scratch
from marketloom.sources.staging import check_staging
from marketloom.sources.stored import StoredTable
from marketloom.sources.workspace import resolve_output_folder

Report = Callable[..., DataFrame]

PROFILES = (
    profiles.profile_paid_ads,
    profiles.profile_social_posts,
    profiles.profile_transactions,
    profiles.profile_customers,
)
STANDARD_REPORTS = (
    channels.channel_roi,
    channels.channel_roi_ranking,
    channels.channel_budget_action,
    channels.channel_capacity,
    channels.budget_scenarios,
    journeys.time_to_first_purchase,
    journeys.time_to_conversion_by_channel,
    journeys.journey_paths,
    journeys.purchase_funnel,
    journeys.touch_depth_ltv,
    attribution.first_touch_attribution,
    attribution.last_touch_attribution,
    attribution.channel_role,
    campaigns.email_campaign_type,
    campaigns.underperforming_email,
    campaigns.top_campaigns,
    campaigns.campaign_profit_summary,
    campaigns.email_spend_saturation,
    ads.paid_ads_platform_type,
    ads.underperforming_ads,
    ads.paid_ads_trends,
    ads.ad_spend_deciles,
    discounts.discount_tier_impact,
    discounts.discount_acquisition,
    discounts.discount_escalation,
    discounts.discount_retention,
    discounts.discount_ltv_impact,
    segments.segment_overview,
    segments.segment_channel,
    segments.best_channel_per_segment,
    segments.age_group_value,
    segments.state_performance,
    segments.optin_comparison,
    segments.optin_lift,
    segments.segment_strategy,
    trends.monthly_performance,
    trends.day_of_week,
    trends.weekend_vs_weekday,
    trends.quarterly_seasonality,
    trends.trend_summary,
    cohorts.signup_cohorts,
    customers.repeat_rate,
    fatigue.email_monthly_trends,
    fatigue.email_frequency_tiers,
    fatigue.onboarding_intensity,
    fatigue.unsubscribe_patterns,
    fatigue.fatigue_cliff,
)


def _count_rows(written: DataFrame) -> dict[str, int]:
    return {"rows": written.count()}


def _current_clean_table(
    spark: SparkSession, rules: CleaningRules, data_dir: str, output_dir: str
) -> StoredTable:
    table = StoredTable(spark, output_dir, rules.name)
    origin = rules.origin(spark, data_dir)
    if table.notes().get("built_from") != origin:
        store_reconciled(spark, rules, data_dir, output_dir, built_from=origin)
    return table


def _materialize_tables(tables: CleanTables, scratch: Scratch) -> CleanTables:
    """The tables as all reports share them. Every read of an updated table itself would merge its deliveries again."""
    tables = copy(tables)
    for name in ("campaigns", "orders"):
        if "update_id" in (rows := getattr(tables, name)).columns:
            setattr(tables, name, scratch.store(rows, compression="zstd"))
    return bucket_by_customer(tables, scratch)


def _refresh_results(
    spark: SparkSession,
    tables: CleanTables,
    inputs: Sequence[StoredTable],
    output_dir: str,
    **options: date | bool,
) -> list[tuple[str, str, int]]:
    """Store each profile and report that was not yet made from these versions of the inputs; list all with sizes."""
    origin = {name: str(value) for name, value in options.items()} | {
        table.name: table.version() for table in inputs
    }
    results = {
        report: StoredTable(spark, output_dir, report.__name__)
        for report in (*PROFILES, *STANDARD_REPORTS)
    }

    def is_current(report: Report) -> bool:
        return results[report].notes().get("built_from") == origin

    def store(report: Report, source: CleanTables) -> None:
        taken = {
            name: value
            for name, value in options.items()
            if name in inspect.signature(report).parameters
        }
        results[report].replace(
            report(spark, source, **taken), _count_rows, built_from=origin
        )

    if pending := [report for report in results if not is_current(report)]:
        with Scratch() as scratch:
            tables = _materialize_tables(tables, scratch)
            run_concurrently(
                spark,
                [
                    partial(store, profile, tables)
                    for profile in pending
                    if profile in PROFILES
                ],
            )
            if reports := [report for report in pending if report not in PROFILES]:
                shared = with_buyer_totals(tables, scratch)
                run_concurrently(
                    spark, [partial(store, report, shared) for report in reports]
                )
    return [
        (
            table.name,
            "profile" if report in PROFILES else "report",
            table.notes()["rows"],
        )
        for report, table in results.items()
    ]


def run_full_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    wide_totals: bool = False,
) -> DataFrame:
    """Store the clean tables, then their profiles, then every standard report; list the outputs and their sizes.

    Each output is a table of its own that records what it was built from. Running again with the same output
    folder therefore redoes only what is missing or out of date, which is how a stopped run is resumed.
    Only staging is read; ``refresh_full_analysis`` takes later deliveries in too. ``wide_totals`` is passed on to
    the reports whose sums can outgrow 64 bits.
    """
    check_staging(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    jobs = [
        partial(_current_clean_table, spark, rules, data_dir, output_dir)
        for rules in all_rules(as_of)
    ]
    clean_layer = run_concurrently(spark, jobs)
    tables = CleanTables.from_stored(spark, output_dir, with_updates=False)
    outputs = [
        (table.name, "clean", table.notes()["clean_rows"]) for table in clean_layer
    ]
    outputs += _refresh_results(
        spark, tables, clean_layer, output_dir, as_of=as_of, wide_totals=wide_totals
    )
    return create_dataframe(
        spark, outputs, "output_name string, stage string, row_count bigint"
    )


def refresh_full_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    batch_days: int = 7,
    wide_totals: bool = False,
) -> DataFrame:
    """Merge pending deliveries into the stored tables, and bring all profiles and standard reports up to date.

    The outputs are those of ``run_full_analysis``, listed with how many of a table's rows deliveries have set.
    Unreadable values of staging and of deliveries are quarantined. Only what is missing or out of date is redone,
    so the same call resumes a stopped run and takes in new deliveries.
    """
    check_staging(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)

    def current(rules: CleaningRules) -> tuple[StoredTable, tuple]:
        if not rules.staging.deliveries:
            table = _current_clean_table(spark, rules, data_dir, output_dir)
            return table, (rules.name, "clean", table.notes()["clean_rows"], 0)
        store_quarantine(spark, rules, data_dir, output_dir)
        store_delivery_quarantine(spark, rules, data_dir, output_dir)
        updated = UpdatedTable(spark, rules, output_dir).catch_up(data_dir, batch_days)
        return updated.table, (
            rules.name,
            "clean",
            *updated.read().agg(count("*"), count("update_id")).first(),
        )

    inputs, outputs = zip(
        *run_concurrently(
            spark, [partial(current, rules) for rules in all_rules(as_of)]
        )
    )
    tables = CleanTables.from_stored(spark, output_dir, as_of)
    results = _refresh_results(
        spark, tables, inputs, output_dir, as_of=as_of, wide_totals=wide_totals
    )
    lines = [*outputs, *((*result, None) for result in results)]
    return create_dataframe(
        spark,
        lines,
        "output_name string, stage string, row_count bigint, updated_rows bigint",
    )
