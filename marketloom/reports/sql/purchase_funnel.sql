with stages (stage, customers) as (
    values
        ('Signed Up', (select count(*) from clean_customer_master)),
        ('Made 1st Purchase', (select count(*) from buyer_totals)),
        ('Made 2nd Purchase', (select count(*) from buyer_totals where orders > 1))
)
select
    *,
    if(
        stage = 'Signed Up',
        100,
        round((100 * customers / (select nullif(count(*), 0) from clean_customer_master))::decimal(38, 8), 1)::double
    ) as pct_remaining
from stages
