with keys as (
    select table_name, unnest(names) as key_column, generate_subscripts(names, 1) as place
    from (
        values
            ('clean_email_campaigns', ['campaign_id', 'send_date']),
            ('clean_paid_ads', ['ad_date', 'platform']),
            ('clean_social_media_organic', ['post_date', 'platform']),
            ('clean_customer_transactions',
                ['customer_id', 'transaction_date', 'campaign_reference', 'referral_source']),
            ('clean_customer_master', ['customer_id', 'customer_segment', 'state'])
    ) as listed (table_name, names)
),
stored as (
    select 'clean_email_campaigns' as table_name, [campaign_id, send_date::varchar] as cells from clean_email_campaigns
    union all select 'clean_paid_ads', [ad_date::varchar, platform] from clean_paid_ads
    union all select 'clean_social_media_organic', [post_date::varchar, platform] from clean_social_media_organic
    union all select 'clean_customer_master', [customer_id, customer_segment, state] from clean_customer_master
    union all
    select 'clean_customer_transactions', [customer_id, transaction_date::varchar, campaign_reference, referral_source]
    from clean_customer_transactions
),
counted as (
    select table_name, place, cell, count(*) as n
    from (select table_name, unnest(cells) as cell, generate_subscripts(cells, 1) as place from stored)
    group by all
)
select
    table_name,
    key_column,
    coalesce(sum(n), 0)::bigint as stored_rows,
    coalesce(sum(n) filter (cell is null), 0)::bigint as null_rows,
    count(cell) as distinct_values,
    first(cell order by n desc, cell) filter (cell is not null) as busiest_value,
    coalesce(max(n) filter (cell is not null), 0) as busiest_rows
from keys left join counted using (table_name, place)
group by all
