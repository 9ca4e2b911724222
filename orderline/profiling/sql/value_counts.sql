SELECT delivery_status, count(*) AS line_count,
       row_number() OVER (ORDER BY count(*) DESC, delivery_status) AS position
FROM raw_order_lines
WHERE delivery_status IS NOT NULL
GROUP BY delivery_status
