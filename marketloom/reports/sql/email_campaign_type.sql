select
    campaign_name,
    count(distinct campaign_id) as campaigns_run,
    sum(emails_sent)::bigint as total_emails_sent,
    sum(opens)::bigint as total_opens,
    sum(clicks)::bigint as total_clicks,
    count(distinct transaction_id) as conversions,
    sum(cost)::double as total_spend,
    coalesce(sum(net_revenue), 0)::double as revenue,
    round((100 * total_opens / nullif(sum(delivered), 0))::decimal(38, 8), 2)::double as open_rate_pct,
    round((100 * total_clicks / nullif(total_opens, 0))::decimal(38, 8), 2)::double as click_rate_pct,
    round((100 * conversions / nullif(total_clicks, 0))::decimal(38, 8), 2)::double as conversion_rate_pct,
    round((100 * sum(unsubscribes) / nullif(sum(delivered), 0))::decimal(38, 8), 3)::double as unsubscribe_rate_pct,
    round((total_spend / nullif(conversions, 0))::decimal(38, 8), 2)::double as cost_per_conversion,
    round((revenue / nullif(total_spend, 0))::decimal(38, 8), 2)::double as roas,
    round((100 * (revenue - total_spend) / nullif(total_spend, 0))::decimal(38, 8), 2)::double as roi_pct,
    rank() over (order by revenue desc nulls first) as revenue_rank,
    rank() over (order by round(revenue / nullif(total_spend, 0), 12) desc nulls first) as roi_rank
from campaign_order_pairs
group by campaign_name
