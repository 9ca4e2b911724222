SELECT segment, department, market, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(COLUMNS(['net_sales', 'profit'])), 0)::DECIMAL(28, 2),
       coalesce(sum(profit), 0)::DOUBLE / nullif(sum(net_sales), 0)::DOUBLE AS margin,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT eligible_order) AS eligible_orders,
       count(DISTINCT late_order) AS late_orders,
       round(10000 * late_orders / nullif(eligible_orders, 0)) / 100 AS late_rate_pct
FROM (${star_lines})
WHERE year(order_date) = 2017 AND shipping_mode IN ('First Class', 'Second Class')
GROUP BY segment, department, market
