select
    if(least_discount > 0, 'Discount Acquisition', 'Full Price Acquisition') as acquisition_type,
    case
        when least_discount = 0 then 'No Discount'
        when least_discount <= 10 then 'Low Discount (≤$10)'
        when least_discount <= 25 then 'Medium Discount ($10-$25)'
        else 'High Discount (>$25)'
    end as acquisition_discount_tier,
    count(*) as total_customers,
    round(avg(least_order)::decimal(38, 8), 2)::double as avg_first_order_value,
    round(avg(least_discount)::decimal(38, 8), 2)::double as avg_first_discount,
    round(avg(revenue)::decimal(38, 8), 2)::double as avg_lifetime_value,
    round(avg(purchases)::decimal(38, 8), 1)::double as avg_lifetime_purchases,
    round(avg(mean_order)::decimal(38, 8), 2)::double as avg_order_value,
    round(avg(100 * discounted_orders / orders)::decimal(38, 8), 1)::double as avg_pct_discount_purchases,
    round(avg(discounts)::decimal(38, 8), 2)::double as avg_total_discounts,
    round(avg(last_day - first_day)::decimal(38, 8), 0)::double as avg_lifespan_days,
    round(avg(idle)::decimal(38, 8), 0)::double as avg_days_since_last_purchase,
    count(*) filter (idle > 90) as likely_churned_customers,
    round((100 * likely_churned_customers / total_customers)::decimal(38, 8), 1)::double as churn_rate_pct,
    round((avg(revenue) / nullif(avg(least_discount), 0))::decimal(38, 8), 2)::double as ltv_per_discount_dollar
from (select *, max(last_day) over () - last_day as idle from buyer_totals)
group by acquisition_type, acquisition_discount_tier
