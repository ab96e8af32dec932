-- The latest delivery of each order id, and the staging rows of all other ids.
with latest as (
    select * exclude (loaded_at)
    from order_versions
    where update_id is not null and transaction_id <> ''
    qualify row_number() over (partition by transaction_id order by loaded_at desc, update_id desc) = 1
)
from latest
union all by name
from clean_customer_transactions anti join latest using (transaction_id)
