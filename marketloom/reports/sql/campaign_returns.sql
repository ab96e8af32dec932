-- Each distinct mailing with its revenue, and the numbers of its spend and size buckets.
select
    cost,
    coalesce(sum(net_revenue), 0) as earned,
    4 - len([bound for bound in [500, 1000, 2000] if cost < bound]) as spend_level,
    4 - len([bound for bound in [10000, 25000, 50000] if emails_sent < bound]) as size_level
from campaign_order_pairs
group by campaign_id, campaign_name, send_date, emails_sent, cost
