-- Each post with each social order of the following week; a post without orders appears once.
from clean_social_media_organic
left join (from clean_customer_transactions where referral_source = 'Social')
    on transaction_date between post_date and post_date + 7
