-- Returns per channel when every post matches every social order.
select channel, spend, matched_revenue as credited, 100 * (matched_revenue - spend) / nullif(spend, 0) as roi
from channel_totals
where channel <> 'Social Organic'
union all
select 'Social Organic', 0, sum(net_revenue) * (select nullif(count(*), 0) from clean_social_media_organic), null
from clean_customer_transactions
where referral_source = 'Social'
