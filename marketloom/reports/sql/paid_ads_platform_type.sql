select
    platform,
    ad_type,
    count(distinct ad_id) as total_ads,
    sum(impressions)::bigint as total_impressions,
    sum(clicks)::bigint as total_clicks,
    sum(conversions)::bigint as total_conversions,
    sum(spend)::double as total_spend,
    sum(revenue)::double as total_revenue,
    round((100 * total_clicks / nullif(total_impressions, 0))::decimal(38, 8), 2)::double as ctr_pct,
    round((100 * total_conversions / nullif(total_clicks, 0))::decimal(38, 8), 2)::double as conversion_rate_pct,
    round((total_spend / nullif(total_clicks, 0))::decimal(38, 8), 2)::double as avg_cpc,
    round((total_spend / nullif(total_conversions, 0))::decimal(38, 8), 2)::double as cost_per_conversion,
    round((total_revenue / nullif(total_spend, 0))::decimal(38, 8), 2)::double as roas,
    round((100 * (total_revenue - total_spend) / nullif(total_spend, 0))::decimal(38, 8), 2)::double as roi_pct,
    case
        when total_revenue / nullif(total_spend, 0) is null then 'N/A'
        when round(total_revenue / total_spend, 12) > 3 then 'A - Excellent'
        when total_revenue / total_spend >= 2 then 'B - Good'
        when total_revenue / total_spend >= 1 then 'C - Fair'
        else 'F - Poor'
    end as performance_grade
from clean_paid_ads
where platform || ad_type is not null
group by platform, ad_type
