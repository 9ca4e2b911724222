SELECT order_status, delivery_status, count(*) AS line_count,
       count(*) FILTER (is_late = 1) AS late_lines, count(DISTINCT order_id) AS order_count
FROM fact_order_lines
WHERE order_status IN ('PENDING', 'PROCESSING', 'PENDING_PAYMENT')
  AND (delivery_status IS NOT NULL OR ship_date IS NOT NULL OR actual_days IS NOT NULL)
GROUP BY order_status, delivery_status
