select
    *,
    rank() over (order by engagement_rate_pct desc nulls last) as engagement_rank,
    rank() over (partition by platform order by engagement_rate_pct desc nulls last) as rank_in_platform
from (
    select
        platform,
        post_type,
        count(distinct post_id) as posts,
        sum(impressions)::bigint as total_impressions,
        sum(total_engagement)::bigint as total_engagement,
        sum(link_clicks)::bigint as total_link_clicks,
        100 * sum(total_engagement) / nullif(sum(impressions), 0) as engagement_rate_pct,
        median(engagement_rate_pct) as median_post_rate_pct
    from clean_social_media_organic
    group by platform, post_type
)
