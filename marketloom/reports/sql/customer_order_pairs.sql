-- Each customer with each of their orders; a customer without orders appears once.
from clean_customer_master left join clean_customer_transactions using (customer_id)
