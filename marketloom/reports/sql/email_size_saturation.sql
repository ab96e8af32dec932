select
    ['Small (<10K)', 'Medium (10K-25K)', 'Large (25K-50K)', 'Very Large (>50K)'][size_level] as size_bucket,
    count(*) as campaign_count,
    round(avg(cost)::decimal(38, 8), 2)::double as avg_spend,
    round(avg(earned)::decimal(38, 8), 2)::double as avg_revenue,
    round(avg(roas)::decimal(38, 8), 2)::double as avg_roas,
    round((100 * (avg(earned) - avg(cost)) / nullif(avg(cost), 0))::decimal(38, 8), 1)::double as avg_roi_pct,
    round((sum(earned) / nullif(sum(cost), 0))::decimal(38, 8), 2)::double as total_roas,
    round((avg(roas) - lag(avg(roas)) over (order by size_level))::decimal(38, 8), 2)::double
        as roas_change_from_previous_tier
from (select *, earned / nullif(cost, 0) as roas from campaign_returns)
group by size_level
