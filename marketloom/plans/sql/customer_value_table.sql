with channels as (
    select
        customer_id,
        first(referral_source order by first_step) as first_channel,
        first(referral_source order by uses desc, referral_source) as usual_channel
    from (select customer_id, referral_source, count(*) as uses, min(step)
        as first_step from numbered_orders group by all)
    group by customer_id
)
select
    customer_id,
    customer_segment,
    coalesce(purchases, 0) as purchases,
    coalesce(revenue, 0)::double as lifetime_value,
    first_day as first_purchase_date,
    last_day as last_purchase_date,
    first_channel,
    usual_channel,
    100 * discounted_orders / orders as discounted_pct,
    if(
        last_day + 90 < date '2025-01-31',
        'Churned',
        ['Occasional', 'One-Time Buyer', 'Occasional', 'Active Repeat'][least(coalesce(purchases, 0), 3) + 1]
    ) as status,
    rank() over (order by coalesce(revenue, 0) desc) as value_rank
from clean_customer_master
left join buyer_totals using (customer_id)
left join channels using (customer_id)
