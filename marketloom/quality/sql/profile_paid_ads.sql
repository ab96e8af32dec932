select
    'Clean Paid Ads' as table_name,
    count(*) as total_rows,
    count(distinct platform) as unique_platforms,
    min(ad_date) as earliest_date,
    max(ad_date) as latest_date
from clean_paid_ads
