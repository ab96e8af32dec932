-- Raw rows of each table, and what became of them.
with counts (table_name, raw_rows, identified, clean_rows, dated) as (
    select 'clean_email_campaigns', count(*), count(campaign_id),
        (select count(*) from clean_email_campaigns), (select count(send_date) from clean_email_campaigns)
    from staging_email_campaigns
    union all
    select 'clean_paid_ads', count(*), count(ad_id),
        (select count(*) from clean_paid_ads), (select count(ad_date) from clean_paid_ads)
    from staging_paid_ads
    union all
    select 'clean_social_media_organic', count(*), count(post_id),
        (select count(*) from clean_social_media_organic), (select count(post_date) from clean_social_media_organic)
    from staging_social_media_organic
    union all
    select 'clean_customer_transactions', count(*), count(transaction_id || customer_id),
        (select count(*) from clean_customer_transactions),
        (select count(transaction_date) from clean_customer_transactions)
    from staging_customer_transactions
    union all
    select 'clean_customer_master', count(*), count(customer_id),
        (select count(*) from clean_customer_master), (select count(signup_date) from clean_customer_master)
    from staging_customer_master
)
select
    table_name,
    raw_rows,
    raw_rows - identified as missing_id_rows,
    identified - clean_rows as duplicate_rows,
    clean_rows,
    clean_rows - dated as undated_rows
from counts
