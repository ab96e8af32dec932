with gaps as (
    select
        own.customer_id,
        own.net_revenue,
        exists (from clean_email_campaigns where campaign_id = own.campaign_reference) as from_campaign,
        own.transaction_date - earlier.transaction_date as gap
    from clean_customer_transactions as own
    asof left join clean_customer_transactions as earlier
        on own.customer_id = earlier.customer_id and own.transaction_date > earlier.transaction_date
    where own.transaction_date is not null
)
select
    from_campaign,
    case when gap <= 90 then 'warm' when gap > 90 then 'lapsed' else 'new' end as warmth,
    count(*) as orders,
    count(distinct customer_id) as customers,
    coalesce(sum(net_revenue), 0)::double as revenue,
    avg(gap) as avg_gap_days,
    100 * orders / sum(orders) over (partition by from_campaign) as pct_of_orders
from gaps
group by from_campaign, warmth
