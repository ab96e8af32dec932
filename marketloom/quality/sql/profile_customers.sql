select
    'Clean Customer Master' as table_name,
    count(*) as total_rows,
    count(distinct customer_id) as unique_customers,
    count(*) filter (age is null) as missing_age,
    count(*) filter (state is null) as missing_state,
    count(*) filter (email_opt_in) as opted_in_count,
    min(signup_date) as earliest_signup,
    max(signup_date) as latest_signup
from clean_customer_master
