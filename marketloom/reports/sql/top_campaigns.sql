with units as (
    select campaign_id, campaign_name, cost, count(transaction_id) as conversions, sum(net_revenue) as earned
    from campaign_order_pairs
    group by all
)
select
    * exclude (cost, earned),
    cost::double as current_spend,
    earned::double as current_revenue,
    round((100 * (earned - cost) / nullif(cost, 0))::decimal(38, 8), 0)::double as roi_pct,
    round((1.5 * cost)::decimal(38, 8), 2)::double as recommended_new_budget,
    round((1.5 * earned)::decimal(38, 8), 2)::double as projected_revenue
from units
where cost > 0 and earned > 3 * cost
order by roi_pct desc, campaign_id, campaign_name, cost
limit 10
