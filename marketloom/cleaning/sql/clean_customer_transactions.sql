-- The orders that came through staging.
select * exclude (update_id, loaded_at) from order_versions where update_id is null
