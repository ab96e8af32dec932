-- Ad results with an id, converted.
with typed as (
    select
        trim(ad_id, ' ') as ad_id,
        try_cast(regexp_extract(regexp_replace(date, '^(..-..)-(....)$', '\2-\1'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            as date) as ad_date,
        coalesce(
            if(contains(lower(platform), 'google'), 'Google Ads', null),
            map {'facebook': 'Facebook', 'fb': 'Facebook', 'linkedin': 'LinkedIn'}[lower(platform)],
            array_to_string([upper(run[1]) || lower(run[2:])
                for run in regexp_extract_all(trim(platform, ' '), '[\pL\pN]+|[^\pL\pN]*')], '')
        ) as platform,
        trim(ad_type, ' ') as ad_type,
        try_cast(floor(try_cast(regexp_extract(impressions, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
            as decimal(38, 24))) as int) as impressions,
        try_cast(floor(try_cast(regexp_extract(clicks, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
            as decimal(38, 24))) as int) as clicks,
        try_cast(try_cast(regexp_extract(spend, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1) as decimal(38, 2))
            as decimal(10, 2)) as spend,
        try_cast(try_cast(regexp_extract(if(revenue[1] = '$', replace(revenue, '$', ''), revenue),
            '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1) as decimal(38, 2)) as decimal(10, 2)) as revenue,
        try_cast(floor(try_cast(regexp_extract(conversions, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)
            as decimal(38, 24))) as int) as conversions
    from staging_paid_ads
    where ad_id is not null
)
select
    *,
    coalesce(round((100.0 * clicks / nullif(impressions, 0))::decimal(38, 8), 2)::double, 0) as ctr_pct,
    coalesce(round((spend / nullif(clicks, 0))::decimal(38, 8), 2)::double, 0) as cpc,
    coalesce(round((revenue / nullif(spend, 0))::decimal(38, 8), 2)::double, 0) as roas,
    coalesce(round((100 * (revenue - spend) / nullif(spend, 0))::decimal(38, 8), 2)::double, 0) as roi_pct
from typed
