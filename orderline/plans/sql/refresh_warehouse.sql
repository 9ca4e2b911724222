WITH staged_lines AS MATERIALIZED (${clean_order_export}),
dim_geography AS (${build_dim_geography}),
dim_shipping AS (${build_dim_shipping}),
fact_order_lines AS (${fact_rows})
SELECT * FROM (${late_rate_by_shipping_mode})
