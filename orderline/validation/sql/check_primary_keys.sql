WITH counts (table_name, row_count, non_null_keys, distinct_keys) AS (
    SELECT 'staged_lines', count(*), count(order_item_id), count(DISTINCT order_item_id) FROM staged_lines
    UNION ALL
    SELECT 'fact_order_lines', count(*), count(line_id), count(DISTINCT line_id) FROM fact_order_lines
    UNION ALL
    SELECT 'dim_customer', count(*), count(customer_id), count(DISTINCT customer_id) FROM dim_customer
    UNION ALL
    SELECT 'dim_product', count(*), count(product_id), count(DISTINCT product_id) FROM dim_product
    UNION ALL
    SELECT 'dim_geography', count(*), count(geography_id), count(DISTINCT geography_id) FROM dim_geography
    UNION ALL
    SELECT 'dim_shipping', count(*), count(shipping_id), count(DISTINCT shipping_id) FROM dim_shipping
)
SELECT *, row_count - distinct_keys AS possible_duplicates, row_count = distinct_keys AS key_holds
FROM counts
