select
    if(least_discount > 0, 'Discount Cohort', 'Full Price Cohort') as cohort_type,
    (datediff('month', first_day, transaction_date) - (day(transaction_date) < day(first_day))::int) % 12
        as months_since_first_purchase,
    count(distinct customer_id) as active_customers,
    round((100 * active_customers / min(cohort_size))::decimal(38, 8), 1)::double as retention_rate_pct
from (select *, count(*) over (partition by least_discount > 0) as cohort_size from buyer_totals)
join clean_customer_transactions using (customer_id)
where transaction_date is not null
group by cohort_type, months_since_first_purchase
