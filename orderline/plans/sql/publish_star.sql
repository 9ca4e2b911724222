WITH dim_customer AS (${build_dim_customer}),
dim_product AS (${build_dim_product}),
dim_geography AS (${build_dim_geography}),
dim_shipping AS (${build_dim_shipping}),
fact_order_lines AS (${fact_rows})
SELECT table_name,
       if(table_name = 'fact_order_lines', 'line_id', table_name[5:] || '_id') AS key_column,
       row_count, row_count - non_null_keys AS null_keys, non_null_keys - distinct_keys AS repeated_keys,
       key_holds
FROM (${check_primary_keys})
WHERE table_name <> 'staged_lines'
UNION ALL
SELECT 'dim_date', 'date', count(*), 0, 0, true FROM (${calendar_days})
