-- The best staging version of each campaign report.
select * exclude (update_id, place_in_source, place)
from campaign_versions
where update_id is null and place_in_source = 1
