select
    if(email_opt_in, 'Email Subscriber', 'Non-Subscriber') as subscriber_status,
    count(distinct customer_id) as customers,
    count(distinct transaction_id) as transactions,
    sum(net_revenue)::double as total_revenue,
    round((total_revenue / customers)::decimal(38, 8), 2)::double as ltv_per_customer,
    round((transactions / customers)::decimal(38, 8), 1)::double as avg_orders_per_customer,
    round(avg(net_revenue)::decimal(38, 8), 2)::double as avg_order_value,
    round((100 * total_revenue / nullif(sum(total_revenue) over (), 0))::decimal(38, 8), 1)::double
        as pct_of_total_revenue
from customer_order_pairs
group by email_opt_in
