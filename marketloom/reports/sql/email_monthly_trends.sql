select
    month,
    reports as campaigns_sent,
    emails_sent::bigint as total_emails,
    opens::bigint as total_opens,
    clicks::bigint as total_clicks,
    round(opening::decimal(38, 8), 2)::double as avg_open_rate_pct,
    round(clicking::decimal(38, 8), 2)::double as avg_click_rate_pct,
    cost::double as total_spend,
    round((opening - lag(opening) over past)::decimal(38, 8), 2)::double as open_rate_change,
    round((clicking - lag(clicking) over past)::decimal(38, 8), 2)::double as ctr_change,
    case sign(opening - lag(opening) over past) + sign(clicking - lag(clicking) over past)
        when 2 then 'Improving'
        when -2 then 'Declining'
        else '→ Mixed'
    end as trend_direction
from campaign_months
where month is not null
window past as (order by month)
