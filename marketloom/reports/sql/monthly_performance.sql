with months as (
    select
        strftime(transaction_date, '%Y-%m') as month,
        count(distinct transaction_id) as transactions,
        count(distinct customer_id) as unique_customers,
        sum(net_revenue) as earned,
        sum(net_revenue)::double as total_revenue,
        round(avg(net_revenue)::decimal(38, 8), 2)::double as avg_order_value,
        sum(items_purchased)::bigint as items_sold
    from clean_customer_transactions
    where transaction_date is not null
    group by all
)
select
    * exclude (earned),
    round((100 * earned / nullif(lag(earned) over past, 0) - 100)::decimal(38, 8), 1)::double as mom_revenue_growth_pct,
    round((100 * transactions / lag(transactions) over past - 100)::decimal(38, 8), 1)::double
        as mom_transaction_growth_pct,
    round((avg(earned) over (past rows 2 preceding))::decimal(38, 8), 2)::double as revenue_3mo_moving_avg,
    (sum(earned) over past)::double as revenue_running_total,
    rank() over (order by earned desc nulls first) as revenue_rank
from months
window past as (order by month)
