select
    campaign_id,
    paid::double as spend,
    count(transaction_id) as orders,
    coalesce(sum(net_revenue), 0)::double as revenue,
    if(paid > 0, revenue / paid, null) as roas,
    case when roas is null then 'unknown' when roas < 0.5 then 'pause' when round(roas, 12) > 3 then 'scale'
        else 'keep' end as signal
from (select campaign_id, sum(cost) as paid from clean_email_campaigns group by all)
left join clean_customer_transactions on campaign_reference = campaign_id
group by campaign_id, paid
