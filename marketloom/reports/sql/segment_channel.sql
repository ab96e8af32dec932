select
    customer_segment,
    referral_source as channel,
    count(distinct customer_id) as customers,
    count(*) as transactions,
    sum(net_revenue)::double as total_revenue,
    round(avg(net_revenue)::decimal(38, 8), 2)::double as avg_order_value,
    round((100 * total_revenue / nullif(sum(sum(net_revenue)) over segment, 0))::decimal(38, 8), 1)::double
        as pct_of_segment_revenue,
    round((transactions / customers)::decimal(38, 8), 1)::double as avg_purchases_per_customer,
    rank() over (segment order by total_revenue desc nulls first) as channel_rank_in_segment
from customer_order_pairs
where customer_segment is not null and transaction_id is not null
group by customer_segment, referral_source
window segment as (partition by customer_segment)
