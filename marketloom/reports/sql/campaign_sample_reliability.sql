select
    campaign_id, campaign_name, send_date, emails_sent, emails_sent < 1000 as small_sample,
    p as open_rate,
    (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) as open_rate_low,
    (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) as open_rate_high,
    q as click_rate,
    (q + z * z / (2 * m) - z * sqrt(q * (1 - q) / m + z * z / (4 * m * m))) / (1 + z * z / m) as click_rate_low,
    (q + z * z / (2 * m) + z * sqrt(q * (1 - q) / m + z * z / (4 * m * m))) / (1 + z * z / m) as click_rate_high
from (
    select *, 1.96::double as z, delivered::double as n, opens::double as m,
        case when delivered > 0 and opens between 0 and delivered then opens / delivered end as p,
        case when opens > 0 and clicks between 0 and opens then clicks / opens end as q
    from clean_email_campaigns
)
