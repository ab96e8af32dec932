-- The checks that each order fails, then counted per check.
with verdicts as (
    select
        net_revenue,
        [
            if(customer.customer_id is null, 'unknown_customer', ''),
            if(transaction_date < signup_date, 'before_signup', ''),
            if(campaign_reference is not null and campaign_id is null, 'unknown_campaign', ''),
            if(transaction_date < first_send, 'before_send', ''),
            if(count(*) over (partition by transaction_id) > 1, 'repeated_id', ''),
            if(net_revenue < 0, 'negative_revenue', ''),
            if(transaction_date is null, 'undated', '')
        ] as failed
    from clean_customer_transactions
    left join clean_customer_master as customer using (customer_id)
    left join (select campaign_id, min(send_date) as first_send from clean_email_campaigns group by all)
        on campaign_id = campaign_reference
)
select
    check_name,
    (select count(*) from verdicts) as checked_rows,
    count(failed) as failed_rows,
    coalesce(sum(net_revenue), 0)::double as failed_revenue
from unnest([
    'unknown_customer', 'before_signup', 'unknown_campaign', 'before_send', 'repeated_id', 'negative_revenue', 'undated'
]) as checks (check_name)
left join verdicts on list_contains(failed, check_name)
group by check_name
