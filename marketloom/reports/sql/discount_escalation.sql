with ends as (
    select
        arg_min(discount_applied, purchase_number) as opening,
        arg_max(discount_applied, purchase_number) as closing,
        count(*) as orders
    from running_avg_discount
    group by customer_id
)
select
    if(
        closing > 1.5 * opening,
        'Discount Escalation (>50% increase)',
        ['Moderate Escalation', 'Stable Discount Expectation', 'Decreasing Discount Need'][2 + sign(opening - closing)]
    ) as discount_behavior,
    count(*) as customer_count,
    round(avg(opening)::decimal(38, 8), 2)::double as avg_first_discount,
    round(avg(closing)::decimal(38, 8), 2)::double as avg_latest_discount,
    round(avg(closing - opening)::decimal(38, 8), 2)::double as avg_discount_change,
    round(avg(orders)::decimal(38, 8), 1)::double as avg_purchases
from ends
group by discount_behavior
