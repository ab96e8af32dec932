select
    customer_segment,
    count(*) as customers,
    sum(revenue)::double as total_revenue,
    round((total_revenue / customers)::decimal(38, 8), 2)::double as ltv,
    coalesce(
        map {
            'High Value': 'VIP treatment: Exclusive offers, loyalty rewards',
            'Medium Value': 'Upsell opportunities: Premium products, bundles',
            'At Risk': 'Win-back campaigns: Special discounts, surveys',
            'New': 'Welcome series: Onboarding, first purchase incentives',
            'Churned': 'Reactivation: Deep discounts, "we miss you" campaigns'
        }[customer_segment],
        'Monitor and segment further'
    ) as recommended_strategy
from clean_customer_master left join buyer_totals using (customer_id)
group by customer_segment
