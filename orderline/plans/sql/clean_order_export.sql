WITH raw_order_lines AS MATERIALIZED (${read_raw_csv})
SELECT * FROM (${clean_order_lines})
