select
    customer_id,
    row_number() over so_far as purchase_number,
    transaction_id,
    transaction_date,
    discount_applied,
    avg(discount_applied) over so_far as running_avg_discount
from clean_customer_transactions
window so_far as (partition by customer_id order by transaction_date, transaction_id, discount_applied rows unbounded
    preceding)
qualify count(*) over (partition by customer_id) >= 3
