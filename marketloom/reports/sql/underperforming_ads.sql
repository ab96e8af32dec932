select
    platform,
    ad_type,
    count(*) as underperforming_ads,
    sum(spend)::double as wasted_spend,
    sum(revenue)::double as poor_revenue,
    round((avg(100 * revenue / spend) - 100)::decimal(38, 8), 1)::double as avg_roi_pct,
    if(avg_roi_pct < -50, 'URGENT: Pause immediately', 'HIGH: Reduce budget 50%') as priority_action
from clean_paid_ads
where spend > 0 and 2 * revenue < spend
group by platform, ad_type
