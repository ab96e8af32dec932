with quarters as (
    select
        format('Q{} {}', quarter(transaction_date), year(transaction_date)) as quarter_label,
        min(transaction_date) as first_day,
        count(*) as transactions,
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
    * exclude (first_day, earned),
    round((100 * earned / nullif(sum(earned) over (), 0))::decimal(38, 8), 1)::double as pct_of_annual_revenue,
    round((100 * earned / nullif(lag(earned, 4) over (order by first_day), 0) - 100)::decimal(38, 8), 1)::double
        as yoy_growth_pct,
    rank() over (order by earned desc nulls first) as revenue_rank,
    case
        when earned > round(1.2 * avg(earned) over (), 8) then 'Peak Season'
        when earned < round(0.8 * avg(earned) over (), 8) then 'Low Season'
        else 'Regular Season'
    end as seasonality
from quarters
