WITH cells AS (
    SELECT order_status, delivery_status, count(*) AS line_count
    FROM raw_order_lines
    WHERE order_status IS NOT NULL AND delivery_status IS NOT NULL
    GROUP BY ALL
)
SELECT order_status, delivery_status, coalesce(line_count, 0) AS line_count
FROM (SELECT order_status, unnest((SELECT list(DISTINCT delivery_status) FROM cells)) AS delivery_status
      FROM (SELECT DISTINCT order_status FROM cells))
LEFT JOIN cells USING (order_status, delivery_status)
