with orders as (
    select row_number() over () as number, transaction_date, net_revenue
    from clean_customer_transactions
    where referral_source = 'Social'
),
pairs as (
    select *, net_revenue / count(*) over (partition by number) as share
    from (select distinct post_id, post_date from clean_social_media_organic where post_date is not null)
    left join orders on transaction_date between post_date and post_date + 7
)
select
    post_id,
    post_date,
    count(number) as window_orders,
    coalesce(sum(net_revenue), 0)::double as window_revenue,
    coalesce(sum(share), 0) as credited_revenue
from pairs
group by post_id, post_date
