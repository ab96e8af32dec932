with units as (select campaign_id, cost, coalesce(sum(net_revenue), 0) as earned from campaign_order_pairs group by all)
unpivot (
    select
        count(distinct campaign_id)::varchar as "Total Campaigns",
        (count(*) filter (earned > cost))::varchar as "Profitable Campaigns",
        (count(*) filter (earned <= cost and cost > 0))::varchar as "Unprofitable Campaigns"
    from units
) on columns(*) into name metric value value
