select
    round(subscriber::decimal(38, 8), 2)::double as avg_subscriber_ltv,
    round(other::decimal(38, 8), 2)::double as avg_non_subscriber_ltv,
    round((subscriber - other)::decimal(38, 8), 2)::double as ltv_lift,
    round((100 * (subscriber - other) / nullif(other, 0))::decimal(38, 8), 1)::double as ltv_lift_percentage
from (
    select avg(net_revenue) filter (email_opt_in) as subscriber, avg(net_revenue) filter (not email_opt_in) as other
    from customer_order_pairs
)
