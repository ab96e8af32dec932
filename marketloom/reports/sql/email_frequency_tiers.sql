with units as (
    select
        customer_id,
        coalesce(ids, 0) as emails,
        count(distinct transaction_id) as purchases,
        sum(net_revenue * coalesce(reports, 1)) as credited
    from customer_order_pairs left join campaign_months on month = strftime(transaction_date, '%Y-%m')
    where transaction_id is not null
    group by customer_id, month, ids
)
select
    email_frequency_tier,
    count(distinct customer_id) as unique_customers,
    round(avg(emails)::decimal(38, 8), 1)::double as avg_emails,
    round(avg(purchases)::decimal(38, 8), 2)::double as avg_purchases,
    round(avg(credited)::decimal(38, 8), 2)::double as avg_revenue,
    sum(credited)::double as total_revenue,
    round(avg(100 * purchases / nullif(emails, 0))::decimal(38, 8), 2)::double as conversion_rate_pct,
    round(avg(credited / nullif(emails, 0))::decimal(38, 8), 2)::double as revenue_per_email,
    rank() over (order by round(avg(credited / nullif(emails, 0)), 9) desc nulls first) as efficiency_rank
from units
asof join (
    values (0, '0 - No Emails'), (1, '1-2 - Low Frequency'), (3, '3-5 - Medium Frequency'),
        (6, '6-8 - High Frequency'), (9, '9+ - Very High Frequency')
) as tiers (fewest, email_frequency_tier) on emails >= fewest
group by email_frequency_tier
