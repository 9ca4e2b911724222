SELECT table_name, row_number() OVER (ORDER BY table_name)::INTEGER AS position, row_count
FROM (${check_primary_keys})
