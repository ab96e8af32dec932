select
    channel,
    spend::double as current_spend,
    revenue::double as current_revenue,
    round((100 * (revenue - spend) / nullif(spend, 0))::decimal(38, 8), 1)::double as current_roi_pct,
    round((1.5 * spend)::decimal(38, 8), 2)::double as scenario_50pct_increase_spend,
    round((1.5 * spend * half_more)::decimal(38, 8), 2)::double as scenario_50pct_increase_revenue,
    if(spend <> 0, 100 * (half_more - 1), null)::double as scenario_50pct_roi,
    round((2 * spend)::decimal(38, 8), 2)::double as scenario_100pct_increase_spend,
    round((2 * spend * doubled)::decimal(38, 8), 2)::double as scenario_100pct_increase_revenue,
    if(spend <> 0, 100 * (doubled - 1), null)::double as scenario_100pct_roi,
    round((1.5 * spend * half_more - revenue)::decimal(38, 8), 2)::double as incremental_revenue_50pct
from channel_totals
join (values ('Email', 2.5, 1.8), ('Paid Ads', 2.2, 2.0)) as assumed (channel, half_more, doubled) using (channel)
