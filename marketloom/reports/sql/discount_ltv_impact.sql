with sides as (
    select
        avg(revenue) filter (least_discount <= 0) as full_value,
        avg(revenue) filter (least_discount > 0) as discount_value,
        100 * avg((least_discount <= 0 and orders > 1)::int) as full_repeats,
        100 * avg((least_discount > 0 and orders > 1)::int) as discount_repeats
    from buyer_totals
)
select
    'Discount Acquisition LTV Impact' as metric,
    round(full_value::decimal(38, 8), 2)::double as full_price_avg_ltv,
    round(discount_value::decimal(38, 8), 2)::double as discount_avg_ltv,
    round((100 * (full_value - discount_value) / nullif(discount_value, 0))::decimal(38, 8), 1)::double
        as ltv_premium_pct
from sides
union all
select
    'Repeat Purchase Rate',
    round(full_repeats::decimal(38, 8), 1)::double,
    round(discount_repeats::decimal(38, 8), 1)::double,
    round((full_repeats - discount_repeats)::decimal(38, 8), 1)::double
from sides
