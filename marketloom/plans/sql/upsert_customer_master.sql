-- The best record of each customer, later deliveries included.
select * exclude (place_in_source, place) from customer_versions where place = 1
