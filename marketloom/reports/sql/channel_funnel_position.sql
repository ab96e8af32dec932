with touches as (
    select
        customer_id,
        referral_source as channel,
        step,
        count(*) over journey as dated_steps,
        first(referral_source) over journey as opener,
        last(referral_source) over journey as closer
    from numbered_orders
    where transaction_date is not null
    window journey as (partition by customer_id order by step rows between unbounded preceding and unbounded following)
)
select
    channel,
    count(distinct customer_id) as journeys,
    count(*) filter (step = 1) as opening_touches,
    count(*) filter (step > 1 and step < dated_steps) as middle_touches,
    count(*) filter (step = dated_steps) as closing_touches,
    count(*) filter (step = 1 and opener <> closer) as handed_on,
    count(*) filter (step = dated_steps and opener <> closer) as taken_over,
    case
        when (handed_on - taken_over) ^ 2 <= 4 * (handed_on + taken_over) then 'Even'
        when handed_on > taken_over then 'Upstream'
        else 'Downstream'
    end as position
from touches
where dated_steps > 1
group by channel
