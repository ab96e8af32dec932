-- Every clean row once per channel that it belongs to. Social orders are marked if they follow no post.
select 'Email' as channel, send_date as day, 1 as activities, emails_sent as reach, cost as spend
from clean_email_campaigns
union all by name
select 'Email' as channel, transaction_date as day, net_revenue as revenue, transaction_id
from clean_customer_transactions semi join clean_email_campaigns on campaign_reference = campaign_id
union all by name
select 'Paid Ads' as channel, ad_date as day, 1 as activities, impressions as reach, spend, revenue, conversions
from clean_paid_ads
union all by name
select 'Social Organic' as channel, post_date as day, 1 as activities, impressions as reach
from clean_social_media_organic
union all by name
select 'Social Organic' as channel, transaction_date as day, net_revenue as revenue, transaction_id,
    not exists (from clean_social_media_organic where transaction_date between post_date and post_date + 7)
        as unprompted
from clean_customer_transactions
where referral_source = 'Social'
