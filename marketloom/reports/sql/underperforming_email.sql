with units as (
    select campaign_id, campaign_name, send_date, emails_sent, clicks, cost,
        count(transaction_id) as conversions, coalesce(sum(net_revenue), 0) as earned
    from campaign_order_pairs
    group by all
)
select
    * exclude (cost, earned),
    cost::double as spend,
    earned::double as revenue,
    (cost - earned)::double as money_lost,
    round((100 * earned / cost)::decimal(38, 8), 0)::double as roi_pct
from units
where cost > 0 and 2 * earned < cost
order by cost - earned desc, campaign_id, campaign_name, send_date, emails_sent, clicks, cost
limit 10
