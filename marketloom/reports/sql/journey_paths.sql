with journeys as (
    select count(*) as orders, list(referral_source order by step)[:4] as opening
    from numbered_orders
    group by customer_id
)
select
    orders as number_of_purchases,
    count(*) as customer_count,
    round((100 * count(*) / (select count(*) from journeys))::decimal(38, 8), 1)::double as pct_of_customers,
    opening[1] as most_common_first_channel,
    opening[2] as most_common_second_channel,
    array_to_string(opening, ' → ') as example_journey_path
from journeys
group by orders, opening
order by customer_count desc, orders, example_journey_path
limit 10
