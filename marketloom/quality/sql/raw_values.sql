-- Every value of the five staging tables, and whether it is a date or number that cannot be read.
with cells as (
    select 'staging_email_campaigns' as table_name, name, value
    from staging_email_campaigns unpivot include nulls (value for name in (columns(*)))
    union all
    select 'staging_paid_ads', name, value
    from staging_paid_ads unpivot include nulls (value for name in (columns(*)))
    union all
    select 'staging_social_media_organic', name, value
    from staging_social_media_organic unpivot include nulls (value for name in (columns(*)))
    union all
    select 'staging_customer_transactions', name, value
    from staging_customer_transactions unpivot include nulls (value for name in (columns(*)))
    union all
    select 'staging_customer_master', name, value
    from staging_customer_master unpivot include nulls (value for name in (columns(*)))
),
prepared as (
    select
        *,
        case name
            when 'send_date' then regexp_replace(
                regexp_replace(value, '^(..)/(..)/(....)$', '\3-\1-\2'), '^(..)-(..)-(....)$', '\3-\2-\1'
            )
            when 'date' then regexp_replace(value, '^(..-..)-(....)$', '\2-\1')
            when 'revenue' then if(value[1] = '$', replace(value, '$', ''), value)
            else trim(value, ' ')
        end as text
    from cells
)
select
    table_name,
    name as column_name,
    value as raw_value,
    trim(value, ' ') <> '' and case
        when name like '%date' then try_cast(regexp_extract(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) is null
        when name in ('cost', 'spend', 'revenue', 'order_value', 'discount_applied') then
            try_cast(try_cast(regexp_extract(text, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1) as decimal(38, 2))
                as decimal(10, 2)) is null
        when name in (
            'emails_sent', 'delivered', 'opens', 'clicks', 'unsubscribes', 'impressions', 'conversions', 'likes',
            'comments', 'shares', 'link_clicks', 'items_purchased', 'age', 'lifetime_orders'
        ) then
            try_cast(floor(try_cast(regexp_extract(text, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
                as decimal(38, 24))) as int) is null
    end as is_unreadable
from prepared
