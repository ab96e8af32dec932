-- One row per customer with orders.
select
    customer_id,
    count(*) as orders,
    count(distinct transaction_id) as purchases,
    count(*) filter (discount_applied > 0) as discounted_orders,
    sum(net_revenue) as revenue,
    avg(net_revenue) as mean_order,
    sum(discount_applied) as discounts,
    min(discount_applied) as least_discount,
    min(order_value) as least_order,
    min(transaction_date) as first_day,
    max(transaction_date) as last_day
from clean_customer_transactions
group by customer_id
