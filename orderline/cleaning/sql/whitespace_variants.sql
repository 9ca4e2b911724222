WITH spellings AS (
    SELECT column_name, raw_value,
           nullif(trim(regexp_replace(raw_value, '[\t-\r\x{85}\pZ]+', ' ', 'g')), '') AS clean_value,
           count(*) AS row_count
    FROM raw_order_lines UNPIVOT (raw_value FOR column_name IN (
        type, order_status, delivery_status, shipping_mode,
        customer_segment, customer_city, customer_state, customer_country,
        product_name, category_name, department_name,
        market, order_region, order_country, order_state, order_city))
    GROUP BY column_name, raw_value
)
SELECT variant.*, coalesce(clean.row_count, 0) AS clean_rows
FROM spellings AS variant
LEFT JOIN spellings AS clean
       ON clean.column_name = variant.column_name AND clean.raw_value = variant.clean_value
WHERE variant.raw_value IS DISTINCT FROM variant.clean_value
