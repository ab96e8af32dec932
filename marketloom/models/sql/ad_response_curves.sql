select
    platform,
    count(*) as days,
    avg(spent) as avg_daily_spend,
    regr_intercept(ln(earned), ln(spent)) as intercept,
    regr_slope(ln(earned), ln(spent)) as elasticity,
    if(count(distinct earned) > 1, regr_r2(ln(earned), ln(spent)), null) as r_squared
from ad_days
where platform is not null and spent > 0 and earned > 0
group by platform
having count(*) >= 10 and count(distinct spent) > 1
