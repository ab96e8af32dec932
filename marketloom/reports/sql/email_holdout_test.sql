with sends as (
    select held_out, unsubscribed,
        (select min(campaign_name) from clean_email_campaigns as c where c.campaign_id = trim(r.campaign_id, ' '))
            as campaign_name,
        exists (
            from clean_customer_transactions as t
            where t.customer_id = trim(r.customer_id, ' ')
                and transaction_date - make_timestamp(epoch_us(sent_at))::date between 0 and 7
        )::int as converts
    from (select distinct * from email_recipients) as r
    where trim(r.customer_id, ' ') in (select customer_id from clean_customer_master)
),
arms as (
    select campaign_name, count(*) filter (not held_out) as mailed_sends, count(*) filter (held_out) as held_out_sends,
        avg(converts) filter (not held_out) as mailed_rate, avg(converts) filter (held_out) as held_out_rate,
        count(*) filter (unsubscribed and not held_out) as unsubscribes
    from sends
    group by all
)
select
    *,
    mailed_rate - held_out_rate as lift,
    sqrt(mailed_rate * (1 - mailed_rate) / mailed_sends + held_out_rate * (1 - held_out_rate) / held_out_sends)
        as std_error,
    lift * mailed_sends as extra_conversions,
    case when lift > 1.96 * std_error then 'helps' when lift < -1.96 * std_error then 'hurts' else 'unclear' end
        as verdict
from arms
