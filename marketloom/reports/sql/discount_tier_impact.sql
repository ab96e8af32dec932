select
    case
        when discount_applied = 0 then 'No Discount'
        when discount_applied <= 10 then 'Small Discount (≤$10)'
        when discount_applied <= 25 then 'Medium Discount ($10-$25)'
        when discount_applied <= 50 then 'Large Discount ($25-$50)'
        else 'Very Large Discount (>$50)'
    end as discount_tier,
    count(*) as transactions,
    count(distinct customer_id) as unique_customers,
    sum(items_purchased)::bigint as total_items,
    round(avg(items_purchased)::decimal(38, 8), 1)::double as avg_items_per_order,
    sum(order_value)::double as gross_revenue,
    sum(discount_applied)::double as total_discounts_given,
    sum(net_revenue)::double as net_revenue,
    round(avg(order_value)::decimal(38, 8), 2)::double as avg_order_value,
    round(avg(net_revenue)::decimal(38, 8), 2)::double as avg_net_revenue,
    round((100 * total_discounts_given / nullif(gross_revenue, 0))::decimal(38, 8), 1)::double as discount_rate_pct,
    round((sum(net_revenue) / transactions)::decimal(38, 8), 2)::double as revenue_per_transaction,
    round((sum(net_revenue) / nullif(total_discounts_given, 0))::decimal(38, 8), 2)::double
        as revenue_per_discount_dollar
from clean_customer_transactions
group by discount_tier
