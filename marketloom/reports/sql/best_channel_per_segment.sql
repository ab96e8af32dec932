select customer_segment, referral_source as best_performing_channel, sum(net_revenue)::double as revenue_from_channel
from customer_order_pairs
where transaction_id is not null
group by customer_segment, referral_source
qualify rank() over (partition by customer_segment order by revenue_from_channel desc nulls first) = 1
