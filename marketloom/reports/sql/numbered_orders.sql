-- Orders with their step in the customer's journey, its length and its value.
select
    *,
    row_number() over (buyer order by transaction_date, transaction_id, referral_source, net_revenue) as step,
    count(*) over buyer as steps,
    sum(net_revenue) over buyer as lifetime_value
from clean_customer_transactions
window buyer as (partition by customer_id)
