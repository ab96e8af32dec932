"""Test channel models against brute-force references and on simulated data with known true effects."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from marketloom.models.markov import markov_channel_attribution
from marketloom.models.mix import (
    marketing_mix_model,
    marketing_mix_returns,
    store_sales_returns,
)
from marketloom.models.response_curves import ad_response_curves, budget_cut_plan
from marketloom.models.uplift import email_persuasion_uplift
from marketloom.operators import sparse
from marketloom.operators.summaries import create_dataframe
from tests.compare import collect_by_key, collect_rows, run_sql_check
from tests.tables import ad, campaign, customer, order, post


def reference_removal_effects(data_dir):
    """Remove each channel from the Markov chain in turn and compute the drop in conversion probability."""
    journeys = defaultdict(dict)
    touchpoints = run_sql_check("numbered_orders", data_dir).select(
        "customer_id, step, referral_source"
    )
    for customer_id, step, source in touchpoints.fetchall():
        journeys[customer_id][step] = source
    states = [
        "<start>",
        *sorted(
            {source for journey in journeys.values() for source in journey.values()}
        ),
        "<end>",
    ]
    counts = np.zeros((len(states), len(states)))
    for journey in journeys.values():
        path = [0, *(states.index(journey[step]) for step in sorted(journey)), -1]
        np.add.at(counts, (path[:-1], path[1:]), 1)
    transition_probs = counts[:-1] / counts[:-1].sum(axis=1, keepdims=True).clip(min=1)
    effects = {}
    for removed in range(1, len(states) - 1):
        remaining = [
            state for state in range(len(transition_probs)) if state != removed
        ]
        conversion_probs = np.linalg.solve(
            np.eye(len(remaining)) - transition_probs[np.ix_(remaining, remaining)],
            transition_probs[remaining, -1],
        )
        effects[states[removed]] = 1 - conversion_probs[0]
    return effects


def journeys_with_rare_channels(num_journeys):
    rng = random.Random(0)
    rare_channels = [
        [f"site {rng.randrange(num_journeys)}" for _ in range(2)]
        for _ in range(num_journeys)
    ]
    journeys = [
        [
            *rng.choices(["email", "social"], k=2),
            *sites[: rng.choice([1, 1, 2])],
            "direct",
        ]
        for sites in rare_channels
    ]
    return [
        order(step, customer_id, source=channel)
        for customer_id, path in enumerate(journeys)
        for step, channel in enumerate(path * 2)
    ]


def test_rare_channel_elimination_and_back_substitution_match_reference(
    spark, staged, monkeypatch
):
    monkeypatch.setattr(sparse, "SMALL_CORE", 10)
    data_dir = staged(orders=journeys_with_rare_channels(150))
    effects = dict(
        collect_rows(
            markov_channel_attribution(spark, data_dir), "channel", "removal_effect"
        )
    )
    assert effects == pytest.approx(reference_removal_effects(data_dir), rel=1e-9)


def test_handles_thousands_of_rare_channels_without_dense_matrix(
    spark, staged, monkeypatch
):
    monkeypatch.setattr(sparse, "MAX_CORE", sparse.SMALL_CORE)
    rows = journeys_with_rare_channels(12_000)
    result = markov_channel_attribution(spark, staged(orders=rows)).toPandas()
    assert len(result) == len({row["referral_source"] for row in rows}) > 8000
    assert result.removal_effect.between(
        1e-5, 1
    ).all() and result.attribution_share.sum() == pytest.approx(1)


def test_core_too_large_for_one_task_uses_join_based_solver(spark, staged, monkeypatch):
    monkeypatch.setattr(sparse, "SMALL_CORE", 10)
    monkeypatch.setattr(sparse, "MAX_CORE", 10)
    # All 35 sites exceed the degree limit for elimination; the rare site is solved by back-substitution.
    journeys = [[first, second] for first in range(35) for second in range(35)] + [
        [0, "rare", 1]
    ]
    journeys += [[site] for site in range(35) for _ in range(300 + 5 * site)]
    rows = [
        order(step, customer_id, source=f"site {site}")
        for customer_id, path in enumerate(journeys)
        for step, site in enumerate(path)
    ]
    data_dir = staged(orders=rows)
    effects = dict(
        collect_rows(
            markov_channel_attribution(spark, data_dir), "channel", "removal_effect"
        )
    )
    assert effects == pytest.approx(reference_removal_effects(data_dir), rel=1e-9)


def make_response_curve_ads(platform, scale, elasticity, days=12):
    daily_spend = {date(2024, 1, day): 100 * day for day in range(1, days + 1)}
    return [
        ad("A", day, platform, spend, f"{scale * spend**elasticity:.2f}")
        for day, spend in daily_spend.items()
    ]


def test_response_curves_recover_power_law(spark, staged):
    constant_spend_ads = [
        ad("A", date(2024, 1, day), "steady", 10, day) for day in range(1, 13)
    ]
    ads = (
        make_response_curve_ads("root", 50, 0.5)
        + make_response_curve_ads("flat", 70, 0)
        + make_response_curve_ads("brief", 5, 0.5, days=9)
        + constant_spend_ads
    )
    curves = collect_by_key(ad_response_curves(spark, staged(ads=ads)), "platform")
    assert set(curves) == {"Root", "Flat"}
    assert tuple(curves["Root"])[1:] == pytest.approx(
        (12, 650, math.log(50), 0.5, 1), rel=1e-4
    )
    assert (curves["Flat"].elasticity, curves["Flat"].r_squared) == (0, None)


@pytest.mark.parametrize("cut", [0, 0.2, 0.9])
def test_budget_cut_equalises_marginal_returns(spark, staged, cut):
    curve_params = {"weak": (5, 0.4), "fair": (20, 0.6), "strong": (900, 0.7)}
    curve_params |= {"nearly linear": (1, 0.999), "growing": (1, 1.2)}
    data_dir = staged(
        ads=[
            row
            for platform, params in curve_params.items()
            for row in make_response_curve_ads(platform, *params)
        ]
    )
    curves = collect_by_key(ad_response_curves(spark, data_dir), "platform")
    plan = budget_cut_plan(spark, data_dir, cut).collect()
    assert {row.platform for row in plan} == {"Weak", "Fair", "Strong", "Nearly Linear"}
    assert sum(row.planned_daily_spend for row in plan) == pytest.approx(
        (1 - cut) * 4 * 650, rel=1e-9
    )
    min_marginal = min(row.marginal_return for row in plan)
    for row in plan:
        marginal = (
            curves[row.platform].elasticity
            * row.planned_predicted_revenue
            / row.planned_daily_spend
        )
        assert 0 < row.planned_daily_spend <= row.current_daily_spend
        assert row.planned_daily_spend < 1e-100 or row.marginal_return == pytest.approx(
            marginal
        )
        assert (
            row.planned_daily_spend == row.current_daily_spend
            or row.marginal_return == pytest.approx(min_marginal)
        )


def test_budget_cut_with_zero_or_one_platform(spark, staged, empty_dir):
    assert budget_cut_plan(spark, empty_dir).count() == 0
    [row] = budget_cut_plan(
        spark, staged(ads=make_response_curve_ads("only", 50, 0.5))
    ).collect()
    assert row.planned_daily_spend == pytest.approx(520)
    with pytest.raises(ValueError):
        budget_cut_plan(spark, empty_dir, cut=1)


def test_mix_model_separates_channel_effects_from_seasonality(spark, staged):
    rng = random.Random(0)
    tables = defaultdict(list)
    adstock = 0.0
    true_ad_contribution = 0.0
    for offset in range(1095):
        day = date(2021, 1, 1) + timedelta(days=offset)
        spend = rng.choice([0, 200])
        adstock = 0.6 * adstock + 0.4 * spend
        effect = 900 * adstock / (adstock + 100)
        true_ad_contribution += effect
        revenue = (
            1000
            + offset
            + 800 * (day.month == 12)
            + 150 * (day.weekday() == 5)
            + effect
            + rng.gauss(0, 30)
        )
        tables["orders"].append(order("T", "C", day, f"{revenue:.2f}"))
        tables["ads"].append(ad("A", day, spend=spend))
        # Email has no true effect, but its spend is concentrated in the peak revenue month.
        tables["campaigns"].append(
            campaign("E", day, cost=rng.randint(0, 50) + 500 * (day.month == 12))
        )
        tables["posts"].append(post("P", day, impressions=rng.randint(0, 1000)))
    tables["orders"] += [
        order("T", "C", sentinel_date, 1500)
        for sentinel_date in ("1900-01-01", "9999-06-30")
    ]
    components = collect_by_key(
        marketing_mix_returns(spark, staged(**tables)), "component"
    )
    assert components["Paid Ads"].contribution == pytest.approx(
        true_ad_contribution, rel=0.05
    )
    assert (
        components["Paid Ads"].carry_over,
        components["Paid Ads"].half_saturation,
    ) == pytest.approx((0.6, 100), rel=0.1)
    assert (
        components["Email"].contribution + components["Social Organic"].contribution
        < 0.03 * true_ad_contribution
    )


@pytest.mark.parametrize(
    "days, everyday_email", [(365, 50), (539, 50), (540, 50), (365, 0)]
)
def test_december_seasonality_is_not_attributed_to_email_with_short_history(
    spark, staged, days, everyday_email
):
    rng = random.Random(days)
    tables = defaultdict(list)
    true_ad_contribution = 0.0
    for offset in range(days):
        day = date(2023, 1, 1) + timedelta(days=offset)
        spend = rng.choice([0, 200])
        true_ad_contribution += (effect := 900 * spend / (spend + 100))
        revenue = 1000 + 800 * (day.month == 12) + effect + rng.gauss(0, 30)
        tables["orders"].append(order("T", "C", day, f"{revenue:.2f}"))
        tables["ads"].append(ad("A", day, spend=spend))
        tables["campaigns"].append(
            campaign(
                "E", day, cost=rng.randint(0, everyday_email) + 500 * (day.month == 12)
            )
        )
    components = collect_by_key(
        marketing_mix_returns(spark, staged(**tables)), "component"
    )
    assert components["Email"].contribution <= 2 * components["Email"].standard_error
    assert components["Paid Ads"].contribution == pytest.approx(
        true_ad_contribution, rel=0.05
    )
    assert components["Baseline"].contribution == pytest.approx(
        days * (1000 + 800 / 12), rel=0.05
    )


def test_total_spend_includes_days_without_orders(spark, staged):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(200)]
    orders = [order("T", "C", day) for day in days[:120]]
    data_dir = staged(orders=orders, ads=[ad("A", day, spend=100) for day in days])
    assert (
        collect_by_key(marketing_mix_returns(spark, data_dir), "component")[
            "Paid Ads"
        ].spend
        == 20_000
    )


def test_store_sales_model_recovers_roas_and_deduplicates_receipts(spark, staged):
    rng = random.Random(0)
    daily_spend = {
        date(2024, 1, 1) + timedelta(days=offset): rng.choice([0, 100])
        for offset in range(300)
    }
    data_dir = staged(
        ads=[ad("A", day, spend=spend) for day, spend in daily_spend.items()]
    )
    receipts = [
        (day.toordinal(), day, 50_000 + 300 * spend + rng.randrange(999))
        for day, spend in daily_spend.items()
    ]
    receipts = create_dataframe(
        spark, receipts * 2, "receipt_id bigint, sale_date date, net_cents bigint"
    )
    receipts.write.parquet(f"{data_dir}/store_orders.parquet")
    returns = collect_by_key(store_sales_returns(spark, data_dir), "component")
    assert returns["Paid Ads"].season_adjusted_roas == pytest.approx(3, rel=0.02)


@pytest.mark.parametrize("folder", ["small_dir", "messy_dir", "empty_dir"])
def test_mix_model_contributions_sum_to_daily_revenue(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    balance = defaultdict(float)
    for day, *_, revenue in run_sql_check("stream_daily_revenue", data_dir).fetchall():
        balance[day] += revenue
    for day, component, contribution, *_ in collect_rows(
        marketing_mix_model(spark, data_dir)
    ):
        balance[day] -= contribution
        assert contribution >= 0 or component in ("Baseline", "Season", "Unexplained")
    assert balance == pytest.approx(dict.fromkeys(balance, 0), abs=1e-6)


@pytest.mark.parametrize("effect", [0, 0.05])
def test_uplift_controls_for_selection_bias_and_seasonality(spark, staged, effect):
    rng = random.Random(0)
    campaigns_per_month = {
        date(2022 + i // 12, i % 12 + 1, 10): (0, 3, 20)[i % 3] for i in range(36)
    }
    campaigns = [
        campaign(f"{day} {i}", day)
        for day, num_sent in campaigns_per_month.items()
        for i in range(num_sent)
    ]
    customers = [
        customer(customer_id, "2021-12-01", opt_in=customer_id % 2)
        for customer_id in range(4000)
    ]
    orders = [
        order("T", customer_id, day)
        for day, num_sent in campaigns_per_month.items()
        for customer_id in range(4000)
        if rng.random()
        < 0.1
        + 0.005 * num_sent
        + customer_id % 2 * (0.15 + effect * math.log1p(num_sent))
    ]
    orders.append(order("T", 0, "9999-12-31"))
    scores = email_persuasion_uplift(
        spark, staged(campaigns=campaigns, customers=customers, orders=orders)
    ).toPandas()
    true_uplift = effect * (math.log(4) + math.log(21)) / 3
    assert len(scores) == 4000
    assert scores.uplift.mean() == pytest.approx(true_uplift, abs=0.012)
    assert (scores.response == "Persuadable").mean() == pytest.approx(
        1 if effect else 0, abs=0.1
    )
    baseline_probs = scores.groupby("email_opt_in").probability_without_email.mean()
    assert baseline_probs[True] - baseline_probs[False] == pytest.approx(0.15, abs=0.02)


def test_uplift_recovers_effect_that_decays_with_inactivity(spark, staged):
    def compute_effect(months_since_order):
        return max(0.09 - 0.03 * math.log(months_since_order), 0)

    rng = random.Random(0)
    campaigns_per_month = {
        date(2022 + i // 12, i % 12 + 1, 10): (0, 3, 20)[i % 3] for i in range(36)
    }
    campaigns = [
        campaign(f"{day} {i}", day)
        for day, num_sent in campaigns_per_month.items()
        for i in range(num_sent)
    ]
    recency = dict.fromkeys(range(4000), 1)
    orders = []
    for day, num_sent in campaigns_per_month.items():
        for customer_id in recency:
            purchased = rng.random() < 0.1 + customer_id % 2 * compute_effect(
                recency[customer_id]
            ) * math.log1p(num_sent)
            orders += [order("T", customer_id, day)] if purchased else []
            recency[customer_id] = 1 if purchased else recency[customer_id] + 1
    customers = [
        customer(customer_id, "2021-12-01", opt_in=customer_id % 2)
        for customer_id in recency
    ]
    scores = email_persuasion_uplift(
        spark, staged(campaigns=campaigns, customers=customers, orders=orders)
    ).toPandas()
    true_uplift = scores.customer_id.map(
        lambda customer_id: compute_effect(recency[int(customer_id)])
        * (math.log(4) + math.log(21))
        / 3
    )
    stratum_median = true_uplift.groupby([scores.frequency, scores.recency]).transform(
        "median"
    )
    assert (scores.uplift - true_uplift).abs().mean() < 0.6 * (
        stratum_median - true_uplift
    ).abs().mean()
    assert (
        (scores.uplift - true_uplift).abs() < 3.4 * scores.standard_error
    ).mean() > 0.95
