-- Posts with an id, converted.
with typed as (
    select
        trim(post_id, ' ') as post_id,
        try_cast(regexp_extract(trim(post_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as post_date,
        array_to_string([upper(run[1]) || lower(run[2:])
            for run in regexp_extract_all(trim(platform, ' '), '[\pL\pN]+|[^\pL\pN]*')], '') as platform,
        trim(post_type, ' ') as post_type,
        try_cast(floor(try_cast(regexp_extract(impressions, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
            as decimal(38, 24))) as int) as impressions,
        coalesce(
            try_cast(regexp_extract(engagement_string, 'likes:([0-9]+)', 1) as int),
            try_cast(floor(try_cast(regexp_extract(likes, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
                as decimal(38, 24))) as int)
        ) as likes,
        coalesce(
            try_cast(regexp_extract(engagement_string, 'comments:([0-9]+)', 1) as int),
            try_cast(floor(try_cast(regexp_extract(comments, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
                as decimal(38, 24))) as int)
        ) as comments,
        coalesce(
            try_cast(regexp_extract(engagement_string, 'shares:([0-9]+)', 1) as int),
            try_cast(floor(try_cast(regexp_extract(shares, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
                as decimal(38, 24))) as int)
        ) as shares,
        try_cast(floor(try_cast(regexp_extract(link_clicks, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
            as decimal(38, 24))) as int) as link_clicks
    from staging_social_media_organic
    where post_id is not null
)
select
    *,
    list_sum([likes, comments, shares, 0])::bigint as total_engagement,
    coalesce(round((100 * total_engagement / nullif(impressions, 0))::decimal(38, 8), 2)::double, 0)
        as engagement_rate_pct
from typed
