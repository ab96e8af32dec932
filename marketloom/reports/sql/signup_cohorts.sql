select
    strftime(signup_date, '%Y-%m') as acquisition_month,
    count(distinct customer_id) as new_customers,
    count(distinct customer_id) filter (transaction_id is not null) as customers_who_purchased,
    round((100 * customers_who_purchased / new_customers)::decimal(38, 8), 1)::double as activation_rate_pct,
    sum(net_revenue)::double as total_cohort_revenue,
    round(avg(net_revenue)::decimal(38, 8), 2)::double as avg_revenue_per_customer,
    round((total_cohort_revenue / new_customers)::decimal(38, 8), 2)::double as revenue_per_acquired_customer,
    case
        when customers_who_purchased / new_customers > 0.5 then 'High Quality Cohort'
        when customers_who_purchased / new_customers > 0.3 then 'Average Cohort'
        else 'Low Quality Cohort'
    end as cohort_quality
from customer_order_pairs
where signup_date is not null
group by acquisition_month
