select
    referral_source as channel,
    count(*) as touches,
    coalesce(sum(lifetime_value) filter (step = 1), 0)::double as first_touch_revenue,
    coalesce(sum(lifetime_value) filter (step = steps), 0)::double as last_touch_revenue,
    coalesce(sum(lifetime_value / steps), 0) as linear_revenue
from numbered_orders
group by referral_source
