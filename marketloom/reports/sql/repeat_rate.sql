select count(*) as total_customers, round((100 * avg(if(orders >= 3, 1, 0)))::decimal(38, 8), 1)::double as repeat_rate
from clean_customer_master left join buyer_totals using (customer_id)
