-- Campaign totals and mean rates per month; undated campaigns form a null month.
select
    strftime(send_date, '%Y-%m') as month,
    count(*) as reports,
    count(distinct campaign_id) as ids,
    sum(columns(['emails_sent', 'delivered', 'opens', 'clicks', 'unsubscribes', 'cost'])),
    avg(open_rate_pct::decimal(18, 2)) as opening,
    avg(click_through_rate_pct::decimal(18, 2)) as clicking
from clean_email_campaigns
group by month
