-- Every raw version of a campaign report, from staging or a later delivery, converted. The places say which
-- version is best among the staging rows, and among all.
select
    trim(campaign_id, ' ') as campaign_id,
    trim(campaign_name, ' ') as campaign_name,
    day as send_date,
    sent as emails_sent,
    if(arrived > sent, sent, arrived) as delivered,
    if(opened > coalesce(arrived, sent), coalesce(arrived, sent), opened) as opens,
    if(clicked > coalesce(opened, 0), opened, clicked) as clicks,
    left_list as unsubscribes,
    paid as cost,
    coalesce(round((100.0 * opened / nullif(arrived, 0))::decimal(38, 8), 2)::double, 0) as open_rate_pct,
    coalesce(round((100.0 * clicked / nullif(opened, 0))::decimal(38, 8), 2)::double, 0) as click_through_rate_pct,
    coalesce(round((paid / nullif(sent, 0))::decimal(38, 12), 4)::double, 0) as cost_per_email,
    update_id,
    row_number() over (
        partition by trim(campaign_id, ' '), campaign_name, send_date, update_id is null
        order by [emails_sent, delivered, opens, clicks, unsubscribes, cost] desc
    ) as place_in_source,
    row_number() over (
        partition by trim(campaign_id, ' '), campaign_name, send_date
        order by emails_sent desc nulls first, loaded_at desc nulls last, update_id desc,
            [delivered, opens, clicks, unsubscribes, cost] desc
    ) as place
from (
    select
        *,
        try_cast(regexp_extract(regexp_replace(regexp_replace(send_date, '^(..)/(..)/(....)$', '\3-\1-\2'),
            '^(..)-(..)-(....)$', '\3-\2-\1'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as day,
        try_cast(floor(try_cast(regexp_extract(emails_sent, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
            as decimal(38, 24))) as int) as sent,
        try_cast(floor(try_cast(regexp_extract(delivered, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
            as decimal(38, 24))) as int) as arrived,
        try_cast(floor(try_cast(regexp_extract(opens, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
            as decimal(38, 24))) as int) as opened,
        try_cast(floor(try_cast(regexp_extract(clicks, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
            as decimal(38, 24))) as int) as clicked,
        try_cast(floor(try_cast(regexp_extract(unsubscribes, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
            as decimal(38, 24))) as int) as left_list,
        try_cast(try_cast(regexp_extract(cost, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1) as decimal(38, 2))
            as decimal(10, 2)) as paid
    from (from staging_email_campaigns union all by name from email_campaign_updates)
    where campaign_id is not null
)
