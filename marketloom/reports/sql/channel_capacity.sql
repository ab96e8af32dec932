with judged as (
    select *, 100 * (revenue - spend) / nullif(spend, 0) as roi, reach / (select nullif(count(*), 0) from buyer_totals)
        as coverage
    from channel_totals
)
select
    channel,
    spend::double as current_spend,
    revenue::double as current_revenue,
    round(roi::decimal(38, 8), 1)::double as current_roi_pct,
    reach::bigint as total_reach,
    round((100 * revenue / (select nullif(sum(revenue), 0) from buyer_totals))::decimal(38, 8), 1)::double
        as pct_of_total_revenue,
    round((spend / nullif(ids, 0))::decimal(38, 8), 2)::double as avg_spend_per_campaign,
    round((revenue / nullif(reach, 0))::decimal(38, 8), 4)::double as revenue_per_impression,
    case
        when coverage > 20 then 'High Saturation (>20x reach)'
        when coverage > 10 then 'Medium Saturation (10-20x)'
        when coverage > 5 then 'Low Saturation (5-10x)'
        else 'Significant Headroom (<5x)'
    end as saturation_level,
    if(
        roi > 200,
        if(coverage < 10, 'Scale Aggressively - High ROI + Low Saturation',
            'Efficient but Saturated - Optimize, Dont Scale'),
        if(coverage < 10, 'Test & Learn - Headroom Available, Improve Efficiency', 'Maintain - Limited Opportunity')
    ) as recommended_strategy
from judged
