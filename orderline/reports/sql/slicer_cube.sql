SELECT grouping(year, market, segment, department, shipping_mode)::INTEGER AS all_mask,
       year, market, segment, department, shipping_mode, count(*) AS line_count,
       coalesce(sum(COLUMNS(['net_sales', 'profit'])), 0)::DECIMAL(28, 2),
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT eligible_order) AS eligible_orders,
       count(DISTINCT late_order) AS late_orders
FROM (SELECT *, year(order_date)::INTEGER AS year FROM (${star_lines}))
GROUP BY CUBE (year, market, segment, department, shipping_mode)
HAVING count(*) > 0
