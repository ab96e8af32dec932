with widths (column_name, width) as (
    values ('campaign_name', 100), ('engagement_string', 200), ('state', 10), ('email_opt_in', 20)
)
select
    table_name,
    column_name,
    count(cell.column_name) as raw_rows,
    raw_rows - count(raw_value) as missing,
    count(*) filter (trim(raw_value, ' ') = '') as blank,
    count(*) filter (trim(raw_value, ' ') not in ('', raw_value)) as padded,
    count(*) filter (length(raw_value) > coalesce(width, 50)) as too_long,
    count(*) filter (is_unreadable) as unreadable
from (select table_name, column_name from information_schema.columns where starts_with(table_name, 'staging_'))
left join raw_values as cell using (table_name, column_name)
left join widths using (column_name)
group by table_name, column_name
