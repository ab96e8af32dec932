select
    channel,
    case
        when roi > 200 then 'Increase budget - Strong ROI above 200%'
        when roi >= 100 then 'Maintain budget - Healthy ROI (100-200%)'
        when roi >= 0 then 'Optimize campaigns - Low ROI (0-100%)'
        when roi < 0 and spend > 0 then 'Reduce spend or pause - Negative ROI'
        else 'Review attribution - Limited data'
    end as recommended_action
from undated_channel_returns
