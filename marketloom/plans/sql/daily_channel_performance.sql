with days as (
    select day, channel, coalesce(sum(columns(['activities', 'reach', 'spend', 'revenue'])), 0)
    from channel_entries
    where day is not null
    group by day, channel
)
select
    today.day,
    today.channel,
    today.activities::bigint as activities,
    today.reach::bigint as reach,
    today.spend::double as spend,
    today.revenue::double as revenue,
    sum(recent.spend)::double as spend_30d,
    sum(recent.revenue)::double as revenue_30d,
    sum(recent.revenue) / nullif(sum(recent.spend), 0) as roas_30d
from days as today
join days as recent on recent.channel = today.channel and recent.day between today.day - 29 and today.day
group by all
