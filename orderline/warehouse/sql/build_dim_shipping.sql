SELECT DISTINCT dense_rank() OVER (ORDER BY shipping_mode) AS shipping_id, shipping_mode
FROM staged_lines
