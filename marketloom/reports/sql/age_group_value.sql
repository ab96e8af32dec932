with ages as (
    select
        age_group,
        count(distinct customer_id) as customers,
        count(distinct transaction_id) as transactions,
        count(distinct customer_id) filter (email_opt_in) as subscribers,
        sum(net_revenue) as earned,
        earned / customers as worth
    from customer_order_pairs
    group by age_group
)
select
    age_group,
    customers,
    transactions,
    earned::double as total_revenue,
    round(worth::decimal(38, 8), 2)::double as avg_ltv,
    round((transactions / customers)::decimal(38, 8), 1)::double as avg_orders_per_customer,
    subscribers as email_subscribers,
    round((100 * subscribers / customers)::decimal(38, 8), 1)::double as email_opt_in_rate_pct,
    round((100 * earned / nullif(sum(earned) over (), 0))::decimal(38, 8), 1)::double as pct_of_total_revenue,
    case
        when worth >= quantile_cont(worth, 0.75) over () then 'High Value Segment (Top 25%)'
        when worth >= quantile_cont(worth, 0.5) over () then 'Above Average Segment'
        when worth >= quantile_cont(worth, 0.25) over () then 'Below Average Segment'
        else 'Growth Opportunity (Bottom 25%)'
    end as segment_classification,
    round((100 * (worth - min(worth) over ()) / nullif(max(worth) over () - min(worth) over (), 0))::decimal(38, 8),
        0)::double as performance_score_0_to_100
from ages
