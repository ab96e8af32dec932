select
    if(isodow(transaction_date) > 5, 'Weekend', 'Weekday') as day_type,
    count(*) as transactions,
    sum(net_revenue)::double as total_revenue,
    round(avg(net_revenue)::decimal(38, 8), 2)::double as avg_order_value,
    round((100 * total_revenue / nullif(sum(total_revenue) over (), 0))::decimal(38, 8), 1)::double
        as pct_of_total_revenue,
    round((total_revenue / transactions)::decimal(38, 8), 2)::double as revenue_per_transaction
from clean_customer_transactions
where transaction_date is not null
group by day_type
