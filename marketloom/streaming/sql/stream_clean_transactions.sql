select
    sale.*,
    customer_segment,
    case
        when customer.customer_id is null then 'unknown_customer'
        when transaction_date < signup_date then 'before_signup'
        else 'ok'
    end as link_status
from clean_customer_transactions as sale left join clean_customer_master as customer using (customer_id)
