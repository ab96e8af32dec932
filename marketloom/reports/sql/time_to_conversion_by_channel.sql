with waits as (
    select referral_source, min(transaction_date - signup_date) as waited, min(net_revenue) as smallest
    from customer_order_pairs
    where transaction_date >= signup_date
    group by customer_id, referral_source
)
select
    referral_source as acquisition_channel,
    count(*) as customers,
    round(avg(waited)::decimal(38, 8), 0)::double as avg_days_to_first_purchase,
    round(median(waited)::decimal(38, 8), 0)::double as median_days_to_first_purchase,
    min(waited) as fastest_conversion_days,
    max(waited) as slowest_conversion_days,
    round(avg(smallest)::decimal(38, 8), 2)::double as avg_first_order_value,
    case
        when avg(waited) < 7 then 'Fast Converter (<1 week)'
        when avg(waited) < 30 then 'Medium Converter (1-4 weeks)'
        else 'Slow Converter (>1 month)'
    end as conversion_speed
from waits
group by referral_source
