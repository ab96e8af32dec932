with months as (
    select date_trunc('month', transaction_date) as start, count(distinct transaction_id) as transactions,
        coalesce(sum(net_revenue), 0) as earned
    from clean_customer_transactions
    where transaction_date is not null
    group by all
),
indexed as (
    select *,
        case when count(*) over whole_year = 12 then 12 * earned / nullif(sum(earned) over whole_year, 0) end as index
    from months
    window whole_year as (partition by year(start))
)
select
    strftime(this.start, '%Y-%m') as month,
    this.transactions,
    this.earned::double as revenue,
    prior.transactions as last_year_transactions,
    prior.earned::double as last_year_revenue,
    100 * (this.transactions - prior.transactions) / prior.transactions as yoy_transaction_growth_pct,
    100 * (this.earned - prior.earned) / nullif(prior.earned, 0) as yoy_revenue_growth_pct,
    this.index as season_index,
    (select avg(index) from indexed where month(start) = month(this.start) and start < this.start)
        as typical_season_index
from indexed as this left join months as prior on prior.start = this.start - interval 1 year
