with rated as (
    select
        round((100.0 * unsubscribes / delivered)::decimal(38, 8), 3)::double::decimal(18, 3) as rate,
        (
            select count(*)
            from clean_email_campaigns as other
            where other.delivered > 0
                and coalesce(own.send_date - other.send_date between 0 and 30, own.send_date is not distinct from
                    other.send_date)
        ) as pressure
    from clean_email_campaigns as own
    where delivered > 0
)
select
    frequency_context,
    count(*) as campaign_count,
    round(avg(pressure)::decimal(38, 8), 1)::double as avg_campaigns_per_month,
    round(avg(rate)::decimal(38, 8), 3)::double as avg_unsubscribe_rate_pct,
    max(rate)::double as max_unsubscribe_rate_pct,
    case
        when avg(rate) > 0.5 then 'HIGH RISK - Reduce Frequency'
        when avg(rate) > 0.3 then 'MODERATE RISK - Monitor Closely'
        else 'LOW RISK - Healthy Rate'
    end as risk_level
from rated
asof join (
    values (15, 'High Frequency Period (15+)'), (10, 'Medium Frequency Period (10-14)'),
        (5, 'Low Frequency Period (5-9)'), (0, 'Very Low Frequency (<5)')
) as tiers (fewest, frequency_context) on pressure >= fewest
group by frequency_context
