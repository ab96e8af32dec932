select
    month,
    ids as campaigns_sent,
    round(opening::decimal(38, 8), 2)::double as avg_open_rate,
    round(clicking::decimal(38, 8), 2)::double as avg_ctr,
    round((100 * unsubscribes / nullif(delivered, 0))::decimal(38, 8), 3)::double as monthly_unsubscribe_rate,
    round((avg_open_rate - lag(avg_open_rate) over past)::decimal(38, 8), 2)::double as mom_open_rate_change,
    round((avg_ctr - lag(avg_ctr) over past)::decimal(38, 8), 2)::double as mom_ctr_change,
    case
        when ids <= lag(ids) over past then 'Stable'
        when greatest(mom_open_rate_change, mom_ctr_change) < 0 then 'FATIGUE SIGNAL - More sends, worse engagement'
        when mom_open_rate_change > 0 then 'Healthy scaling'
        else 'Stable'
    end as fatigue_indicator
from campaign_months
window past as (order by month nulls last)
