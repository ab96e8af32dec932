with delivered as (from clean_email_campaigns where delivered > 0)
select
    day as send_date,
    count(*) filter (send_date = day) as campaigns,
    count(*) as campaigns_30d,
    sum(delivered)::bigint as delivered_30d,
    coalesce(sum(unsubscribes), 0)::bigint as unsubscribes_30d,
    100 * unsubscribes_30d / delivered_30d as unsubscribe_rate_pct,
    unsubscribe_rate_pct > 0.5 as high_risk
from (select distinct send_date as day from delivered) join delivered on send_date between day - 30 and day
group by day
