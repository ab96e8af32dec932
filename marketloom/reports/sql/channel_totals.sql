-- Sums over pairs, per channel. Revenue is null where nothing matched.
select 'Email' as channel, count(distinct campaign_id) as ids, sum(emails_sent) as reach, sum(clicks) as engaged,
    sum(cost) as spend, sum(net_revenue) as matched_revenue, coalesce(matched_revenue, 0) as revenue,
    count(distinct transaction_id) as won
from campaign_order_pairs
union all
select 'Paid Ads', count(distinct ad_id), sum(impressions), sum(clicks),
    sum(spend), sum(revenue), sum(revenue), sum(conversions)
from clean_paid_ads
union all
select 'Social Organic', count(distinct post_id), sum(impressions), sum(total_engagement),
    0, sum(net_revenue), coalesce(sum(net_revenue), 0), count(distinct transaction_id)
from post_order_pairs
