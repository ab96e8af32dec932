select *, rank() over (order by roi_pct desc nulls last) as roi_rank
from (
    select
        channel,
        coalesce(sum(reach), 0)::bigint as total_reach,
        coalesce(sum(spend), 0)::double as total_spend,
        coalesce(sum(revenue), 0)::double as total_revenue,
        (coalesce(sum(conversions), 0) + count(distinct transaction_id))::bigint as conversions,
        total_spend / nullif(coalesce(sum(conversions), 0) + count(distinct transaction_id), 0) as cost_per_acquisition,
        100 * (total_revenue - total_spend) / nullif(total_spend, 0) as roi_pct
    from unnest(['Email', 'Paid Ads', 'Social Organic']) as channels (channel)
    left join (from channel_entries where unprompted is not true) using (channel)
    group by channel
)
