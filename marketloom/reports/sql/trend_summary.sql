with months as (
    select strftime(transaction_date, '%Y-%m') as month, sum(net_revenue) as earned
    from clean_customer_transactions
    group by all
)
select
    min(transaction_date)::varchar as data_start_date,
    max(transaction_date)::varchar as data_end_date,
    sum(net_revenue)::double as total_revenue_analyzed,
    round(avg(net_revenue)::decimal(38, 8), 2)::double as avg_order_value,
    (select count(*) from months) as months_of_data,
    (
        select round((100 * (series[-1] - series[1]) / nullif(series[1], 0))::decimal(38, 8), 1)::double
        from (select list(earned order by month nulls last) as series from months)
    ) as total_growth_pct,
    (
        select round((100 * (series[-1] - series[1]) / nullif(series[1], 0))::decimal(38, 8), 1)::double
        from (select list(earned order by month) as series from months where month is not null)
    ) as dated_growth_pct
from clean_customer_transactions
