"""Registry of jobs by name. Each is called as ``job(spark, data_dir, **options)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketloom.models import (
    churn,
    clusters,
    customer_value,
    forecast,
    markov,
    mix,
    response_curves,
    uplift,
)
from marketloom.plans import (
    clean_layer,
    csv_load,
    full_analysis,
    lookups,
    marts,
    updates,
)
from marketloom.quality import integrity, profiles, quarantine
from marketloom.reports import (
    attribution,
    campaigns,
    capping,
    channels,
    cohorts,
    discounts,
    estimates,
    fatigue,
    holdout,
    journeys,
    segments,
    social,
    trends,
)
from marketloom.streaming import campaigns as campaign_streams
from marketloom.streaming import orders as order_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        full_analysis.run_full_analysis,
        full_analysis.refresh_full_analysis,
        csv_load.load_csv_files,
        csv_load.load_csv_exports,
        csv_load.validate_csv_exports,
        clean_layer.clean_email_campaigns,
        clean_layer.clean_paid_ads,
        clean_layer.clean_social_media_organic,
        clean_layer.clean_customer_transactions,
        clean_layer.clean_customer_master,
        clean_layer.rebuild_clean_layer,
        lookups.layout_clean_tables,
        updates.upsert_customer_master,
        updates.upsert_email_campaigns,
        updates.merge_transaction_updates,
        *full_analysis.PROFILES,
        profiles.staging_column_profile,
        quarantine.unreadable_values,
        integrity.transaction_integrity,
        *full_analysis.STANDARD_REPORTS,
        channels.channel_roi_counted_once,
        attribution.multi_touch_attribution,
        attribution.channel_funnel_position,
        campaigns.email_campaign_type_counted_once,
        campaigns.email_size_saturation,
        social.social_post_attribution,
        social.social_platform_performance,
        discounts.discount_acquisition_by_first_order,
        discounts.running_avg_discount,
        segments.segment_price_sensitivity,
        cohorts.cohort_retention_matrix,
        fatigue.email_warm_buyers,
        estimates.approx_buyer_reach,
        estimates.approx_ltv_quartiles,
        marts.daily_channel_performance,
        marts.customer_value_table,
        order_streams.stream_clean_transactions,
        order_streams.stream_daily_revenue,
        order_streams.stream_customer_journeys,
        order_streams.stream_campaign_returns,
        campaign_streams.stream_email_pressure,
        markov.markov_channel_attribution,
        response_curves.ad_response_curves,
        response_curves.budget_cut_plan,
        clusters.customer_value_clusters,
        churn.churn_prediction,
        customer_value.customer_value_prediction,
        forecast.revenue_forecast,
        mix.marketing_mix_model,
        mix.marketing_mix_returns,
        uplift.email_persuasion_uplift,
        capping.email_frequency_capping,
        holdout.email_holdout_test,
        holdout.email_holdout_by_segment,
        trends.monthly_year_over_year,
        journeys.touch_depth_conversion,
        campaigns.campaign_sample_reliability,
        mix.store_sales_returns,
    )
}
