select
    'Clean Social Media' as table_name,
    count(*) as total_rows,
    count(distinct platform) as unique_platforms,
    avg(engagement_rate_pct) as avg_engagement_rate,
    min(post_date) as earliest_date,
    max(post_date) as latest_date
from clean_social_media_organic
