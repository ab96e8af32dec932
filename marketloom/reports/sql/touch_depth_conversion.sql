with buyers as (
    select count(distinct transaction_id) as touches, count(*) as n, count(net_revenue) as priced,
        sum(net_revenue) as earned, min(transaction_date - signup_date) filter (transaction_date >= signup_date) as days
    from clean_customer_transactions left join clean_customer_master using (customer_id)
    group by customer_id
)
select
    case when touches > 2 then '3+' else touches::varchar end as touch_depth,
    count(*) as customers,
    count(days) as timed_customers,
    avg(days) as avg_days_to_conversion,
    median(days)::double as median_days_to_conversion,
    sum(n)::bigint as orders,
    sum(earned) / nullif(sum(priced), 0) as avg_order_value
from buyers
group by all
