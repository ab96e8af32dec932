-- The best staging record of each customer.
select * exclude (update_id, place_in_source, place)
from customer_versions
where update_id is null and place_in_source = 1
