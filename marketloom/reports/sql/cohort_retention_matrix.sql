with followed as (
    select
        customer_id,
        net_revenue,
        strftime(first(transaction_date) over journey, '%Y-%m') as cohort_month,
        first(discount_applied) over journey > 0 as first_order_discounted,
        datediff('month', first(transaction_date) over journey, transaction_date) as months_since
    from clean_customer_transactions
    where transaction_date is not null
    window journey as (partition by customer_id order by transaction_date, transaction_id, discount_applied)
)
select distinct
    cohort_month,
    first_order_discounted,
    months_since,
    count(distinct customer_id) over cohort as cohort_size,
    count(distinct customer_id) over (partition by cohort_month, first_order_discounted, months_since)
        as active_customers,
    100 * active_customers / cohort_size as retention_pct,
    coalesce(sum(net_revenue) over (cohort order by months_since), 0) / cohort_size as cumulative_value_per_customer
from followed
window cohort as (partition by cohort_month, first_order_discounted)
