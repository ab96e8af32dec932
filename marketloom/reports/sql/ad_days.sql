-- Spend and revenue per platform and day.
select platform, ad_date, sum(spend) as spent, sum(revenue) as earned
from clean_paid_ads
where ad_date is not null
group by all
