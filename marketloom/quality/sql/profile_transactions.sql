select
    'Clean Transactions' as table_name,
    count(*) as total_rows,
    count(distinct customer_id) as unique_customers,
    count(distinct referral_source) as unique_sources,
    sum(net_revenue)::double as total_revenue,
    min(transaction_date) as earliest_transaction,
    max(transaction_date) as latest_transaction
from clean_customer_transactions
