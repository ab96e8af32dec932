with months as (
    select
        strftime(ad_date, '%Y-%m') as month,
        platform,
        count(*) as ads_run,
        sum(spend)::double as total_spend,
        sum(revenue)::double as total_revenue,
        avg(cpc::decimal(18, 2)) as price,
        avg(roas::decimal(18, 2)) as earned
    from clean_paid_ads
    where ad_date is not null
    group by all
)
select
    * exclude (price, earned, before),
    round(price::decimal(38, 8), 2)::double as avg_cost_per_click,
    round(earned::decimal(38, 8), 2)::double as avg_roas,
    round((price - before)::decimal(38, 8), 2)::double as cpc_change,
    round((100 * (price - before) / nullif(before, 0))::decimal(38, 8), 1)::double as cpc_change_pct,
    ['CPC Decreasing (Good)', 'Stable', 'CPC Increasing (Monitor)'][2 + sign(coalesce(round(price - before, 12), 0))]
        as cost_trend
from (select *, lag(price) over (partition by platform order by month) as before from months)
