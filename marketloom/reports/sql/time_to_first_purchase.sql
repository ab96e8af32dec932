with waits as (
    select min(transaction_date - signup_date) as waited, min(net_revenue) as smallest
    from customer_order_pairs
    where transaction_date >= signup_date
    group by customer_id
)
select
    count(*) as total_customers,
    round(avg(waited)::decimal(38, 8), 1)::double as avg_days_to_first_purchase,
    round(median(waited)::decimal(38, 8), 0)::double as median_days_to_first_purchase,
    count(*) filter (waited <= 7) as converted_within_week,
    count(*) filter (waited <= 30) as converted_within_month,
    count(*) filter (waited <= 90) as converted_within_quarter,
    round((100 * converted_within_week / nullif(total_customers, 0))::decimal(38, 8), 1)::double
        as pct_convert_within_week,
    round(avg(smallest)::decimal(38, 8), 2)::double as avg_first_order_value
from waits
