select
    transaction_date,
    referral_source as channel,
    count(*) as orders,
    count(*) filter (discount_applied > 0) as discounted_orders,
    sum(discount_applied)::double as discounts,
    coalesce(sum(net_revenue), 0)::double as net_revenue
from clean_customer_transactions
where transaction_date is not null
group by all
