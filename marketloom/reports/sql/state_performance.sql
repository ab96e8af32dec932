select
    state,
    count(distinct customer_id) as customers,
    count(distinct transaction_id) as transactions,
    sum(net_revenue)::double as total_revenue,
    round((total_revenue / customers)::decimal(38, 8), 2)::double as revenue_per_customer,
    round(avg(net_revenue)::decimal(38, 8), 2)::double as avg_order_value,
    round((transactions / customers)::decimal(38, 8), 1)::double as avg_orders_per_customer,
    round((100 * count(distinct customer_id) filter (email_opt_in) / customers)::decimal(38, 8), 1)::double
        as email_opt_in_rate_pct,
    rank() over (order by total_revenue desc nulls first) as revenue_rank,
    rank() over (order by round(total_revenue / customers, 10) desc nulls first) as ltv_rank,
    case
        when total_revenue > quantile_cont(total_revenue, 0.75) over () then 'Tier 1: Top Market'
        when total_revenue > quantile_cont(total_revenue, 0.5) over () then 'Tier 2: Strong Market'
        when total_revenue > quantile_cont(total_revenue, 0.25) over () then 'Tier 3: Growing Market'
        else 'Tier 4: Emerging Market'
    end as market_tier
from customer_order_pairs
where state is not null
group by state
order by revenue_rank, state
limit 15
