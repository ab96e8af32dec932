-- Each campaign row with each order that references it; a campaign without orders appears once.
from clean_email_campaigns left join clean_customer_transactions on campaign_reference = campaign_id
