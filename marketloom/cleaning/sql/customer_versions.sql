-- Every raw version of a customer record, from staging or a later delivery, converted. The places say which
-- version is best among the staging rows, and among all.
select
    trim(customer_id, ' ') as customer_id,
    joined as signup_date,
    if(stated_age between 18 and 100, stated_age, null) as age,
    upper(trim(state, ' ')) as state,
    trim(customer_segment, ' ') as customer_segment,
    coalesce(lower(trim(email_opt_in, ' ')) in ('true', 'yes', '1', 't', 'y'), false) as email_opt_in,
    try_cast(floor(try_cast(regexp_extract(lifetime_orders, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
        as decimal(38, 24))) as int) as lifetime_orders,
    ((20250131 - strftime(joined, '%Y%m%d')::int) // 10000)::int as customer_tenure_years,
    case
        when stated_age between 18 and 24 then '18-24'
        when stated_age between 25 and 64 then format('{}5-{}4', (stated_age - 5) // 10, (stated_age + 5) // 10)
        when stated_age between 65 and 100 then '65+'
        else 'Unknown'
    end as age_group,
    update_id,
    row_number() over (
        partition by trim(customer_id, ' '), update_id is null
        order by age is null, state is null,
            [signup_date, age, state, customer_segment, email_opt_in, lifetime_orders] desc
    ) as place_in_source,
    row_number() over (
        partition by trim(customer_id, ' ')
        order by age is null, state is null, signup_date desc nulls first, loaded_at desc nulls last,
            update_id desc, [age, state, customer_segment, email_opt_in, lifetime_orders] desc
    ) as place
from (
    select
        *,
        try_cast(regexp_extract(trim(signup_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as joined,
        try_cast(floor(try_cast(regexp_extract(age, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1) as decimal(38, 24)))
            as int) as stated_age
    from (from staging_customer_master union all by name from customer_master_updates)
    where customer_id is not null
)
