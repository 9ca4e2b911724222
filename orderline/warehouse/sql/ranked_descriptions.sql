-- What each staged line says about its customer. The latest line has recency 1.
SELECT customer_id, order_ts, COLUMNS('^customer_(segment|city|state|country)$') AS '\1',
       row_number() OVER (
           PARTITION BY customer_id
           ORDER BY order_ts DESC, order_item_id DESC, customer_segment DESC, customer_city DESC,
                    customer_state DESC, customer_country DESC) AS recency
FROM staged_lines
WHERE customer_id IS NOT NULL
