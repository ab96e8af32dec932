select
    customer_id,
    count(*) as touches,
    sum(net_revenue)::double as lifetime_value,
    min(transaction_date) as first_date,
    max(transaction_date) as last_date,
    arg_min(referral_source, step) as first_channel,
    arg_max(referral_source, step) as last_channel
from numbered_orders
group by customer_id
