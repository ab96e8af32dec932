-- The best version of each campaign report, later deliveries included.
select * exclude (place_in_source, place) from campaign_versions where place = 1
