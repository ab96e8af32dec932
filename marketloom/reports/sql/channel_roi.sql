select
    channel,
    ids as total_campaigns,
    reach::bigint as total_reach,
    engaged::bigint as total_engagements,
    spend::double as total_spend,
    revenue::double as total_revenue,
    won::bigint as conversions,
    round(engagement::decimal(38, 8), 2)::double as engagement_rate_pct,
    round((spend / nullif(won, 0))::decimal(38, 8), 2)::double as cost_per_acquisition,
    round(earned::decimal(38, 8), 2)::double as roas,
    round((100 * (earned - 1))::decimal(38, 8), 2)::double as roi_pct,
    round((revenue / nullif(won, 0))::decimal(38, 8), 2)::double as revenue_per_conversion,
    round((spend / nullif(reach, 0))::decimal(38, 8), 4)::double as cost_per_impression,
    round((0.4 * coalesce(earned, 0) + 0.3 * engagement + 0.3 * coalesce(earned - 1, 0))::decimal(38, 8), 2)::double
        as efficiency_score
from (select *, 100 * engaged / nullif(reach, 0) as engagement, revenue / nullif(spend, 0)
    as earned from channel_totals)
