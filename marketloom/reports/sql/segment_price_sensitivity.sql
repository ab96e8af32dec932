select
    customer_segment,
    count(*) as orders,
    count(distinct customer_id) as buyers,
    buyers - count(distinct customer_id) filter (not discounted) as discount_only_buyers,
    100 * avg(discounted::int) as discounted_pct,
    avg(order_value) filter (discounted) as avg_discounted_value,
    avg(order_value) filter (not discounted) as avg_full_price_value,
    if(
        count(distinct discount_applied) filter (discounted) > 1 and count(distinct order_value) filter (discounted) >
            1,
        corr(discount_applied, order_value) filter (discounted),
        null
    ) as discount_value_correlation
from (select *, discount_applied > 0 as discounted from customer_order_pairs where order_value is not null)
group by customer_segment
