SELECT order_status, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(COLUMNS(['net_sales', 'profit']))::DECIMAL(28, 2),
       row_number() OVER (ORDER BY count(*) DESC, order_status) AS position
FROM fact_order_lines
GROUP BY order_status
