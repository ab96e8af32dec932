select
    referral_source as channel,
    count(*) filter (step = 1) as new_customers_acquired,
    count(distinct customer_id) filter (step > 1) as repeat_customers,
    sum(if(step = 1, net_revenue, 0))::double as acquisition_revenue,
    sum(if(step = 1, 0, net_revenue))::double as retention_revenue,
    round((100 * repeat_customers / nullif(new_customers_acquired, 0))::decimal(38, 8), 1)::double
        as repeat_purchase_rate_pct,
    case
        when new_customers_acquired > 2 * repeat_customers then 'Acquisition Channel'
        when new_customers_acquired < repeat_customers then 'Retention Channel'
        else 'Balanced Channel'
    end as channel_strength
from numbered_orders
group by referral_source
