with runs as (
    select platform, spend_decile, count(*) as days_in_decile,
        avg(spent) as mean_spent, avg(earned) as mean_earned, avg(earned / nullif(spent, 0)) as roas
    from (select *, ntile(10) over (partition by platform order by spent, ad_date) as spend_decile from ad_days)
    group by all
)
select
    platform,
    spend_decile,
    days_in_decile,
    round(mean_spent::decimal(38, 8), 2)::double as avg_daily_spend,
    round(mean_earned::decimal(38, 8), 2)::double as avg_daily_revenue,
    round(roas::decimal(38, 8), 2)::double as avg_roas,
    round((100 * (mean_earned - mean_spent) / nullif(mean_spent, 0))::decimal(38, 8), 1)::double as avg_roi_pct,
    ['Diminishing Returns', 'Stable Returns', 'Increasing Returns'][2 + sign(coalesce(round(roas - before, 12), 0))]
        as efficiency_trend
from (select *, lag(roas) over (partition by platform order by spend_decile) as before from runs)
