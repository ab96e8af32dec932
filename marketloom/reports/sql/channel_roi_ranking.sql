select
    case
        when roi is null then 'BEST PERFORMER'
        when roi = min(roi) over () then 'NEEDS IMPROVEMENT'
        else 'Good Performance'
    end as performance_status,
    channel,
    credited::double as total_revenue,
    spend::double as total_spend,
    round(roi::decimal(38, 8), 2)::double as roi_percentage
from undated_channel_returns
