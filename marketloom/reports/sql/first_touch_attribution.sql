select
    referral_source as first_touch_channel,
    count(*) as customers_acquired,
    sum(lifetime_value)::double as first_touch_attributed_revenue,
    round(avg(lifetime_value)::decimal(38, 8), 2)::double as avg_ltv_per_customer,
    round((100 * sum(lifetime_value) / (select nullif(sum(revenue), 0) from buyer_totals))::decimal(38, 8), 1)::double
        as pct_of_total_revenue
from numbered_orders
where step = 1
group by referral_source
