-- Every raw order with both ids, from staging or a later delivery, converted.
select
    trim(transaction_id, ' ') as transaction_id,
    trim(customer_id, ' ') as customer_id,
    try_cast(regexp_extract(trim(transaction_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as transaction_date,
    gross as order_value,
    items as items_purchased,
    if(origin ilike '%paid%search%', 'Paid Search', titled_origin) as referral_source,
    nullif(trim(campaign_reference, ' '), '') as campaign_reference,
    coalesce(discount, 0)::decimal(10, 2) as discount_applied,
    (gross - coalesce(discount, 0))::decimal(11, 2) as net_revenue,
    round((gross / nullif(items, 0))::decimal(38, 8), 2)::double as avg_item_value,
    update_id,
    loaded_at
from (
    select
        *,
        coalesce(nullif(trim(referral_source, ' '), ''), 'unknown') as origin,
        array_to_string([upper(run[1]) || lower(run[2:]) for run in regexp_extract_all(origin, '[\pL\pN]+|[^\pL\pN]*')],
            '') as titled_origin,
        try_cast(try_cast(regexp_extract(order_value, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1) as decimal(38, 2))
            as decimal(10, 2)) as gross,
        try_cast(try_cast(regexp_extract(discount_applied, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
            as decimal(38, 2)) as decimal(10, 2)) as discount,
        try_cast(floor(try_cast(regexp_extract(items_purchased, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
            as decimal(38, 24))) as int) as items
    from (from staging_customer_transactions union all by name from transaction_updates)
    where transaction_id is not null and customer_id is not null
)
