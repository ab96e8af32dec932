select table_name, column_name, raw_value, count(*) as occurrences from raw_values where is_unreadable group by all
