select
    customer_segment,
    count(distinct customer_id) as total_customers,
    count(distinct transaction_id) as total_transactions,
    sum(net_revenue)::double as total_revenue,
    round((total_revenue / total_customers)::decimal(38, 8), 2)::double as avg_ltv_per_customer,
    round((total_transactions / total_customers)::decimal(38, 8), 1)::double as avg_orders_per_customer,
    round((total_revenue / nullif(total_transactions, 0))::decimal(38, 8), 2)::double as avg_order_value,
    round((sum(items_purchased) / nullif(total_transactions, 0))::decimal(38, 8), 1)::double as avg_items_per_order,
    round(avg(customer_tenure_years)::decimal(38, 8), 1)::double as avg_tenure_years,
    round((100 * total_revenue / nullif(sum(sum(net_revenue)) over (), 0))::decimal(38, 8), 1)::double
        as pct_of_total_revenue,
    round((100 * total_customers / sum(total_customers) over ())::decimal(38, 8), 1)::double as pct_of_customer_base,
    rank() over (order by total_revenue desc nulls first) as revenue_rank,
    rank() over (order by round(total_revenue / total_customers, 10) desc nulls first) as ltv_rank
from customer_order_pairs
group by customer_segment
