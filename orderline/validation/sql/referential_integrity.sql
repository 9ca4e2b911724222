SELECT 'dim_customer' AS dimension, count(*) AS orphan_rows, count(DISTINCT customer_id) AS missing_keys
FROM fact_order_lines ANTI JOIN dim_customer USING (customer_id)
UNION ALL
SELECT 'dim_product', count(*), count(DISTINCT product_id)
FROM fact_order_lines ANTI JOIN dim_product USING (product_id)
UNION ALL
SELECT 'dim_geography', count(*), count(DISTINCT geography_id)
FROM fact_order_lines ANTI JOIN dim_geography USING (geography_id)
UNION ALL
SELECT 'dim_shipping', count(*), count(DISTINCT shipping_id)
FROM fact_order_lines ANTI JOIN dim_shipping USING (shipping_id)
UNION ALL
SELECT 'dim_date', count(*), count(DISTINCT order_date)
FROM fact_order_lines ANTI JOIN (${calendar_days}) ON order_date = date
