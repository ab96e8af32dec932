select insight, count(customer_id) as count, round(avg(revenue)::decimal(38, 8), 2)::double as avg_ltv
from (
    values ('Multi-Touch Customers', 2, null), ('Single-Touch Customers', 1, 1),
        ('Customers with 3+ Touchpoints', 3, null)
) as depths (insight, fewest, most)
left join buyer_totals on purchases between fewest and coalesce(most, purchases)
group by insight
