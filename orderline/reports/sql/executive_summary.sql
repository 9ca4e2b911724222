SELECT count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(COLUMNS(['gross_sales', 'discount', 'net_sales', 'profit'])), 0)::DECIMAL(28, 2),
       sum(profit)::DOUBLE / nullif(sum(net_sales), 0)::DOUBLE AS margin,
       count(*) FILTER (is_loss = 1) / nullif(count(*), 0) AS loss_line_share,
       count(DISTINCT eligible_order) AS eligible_orders,
       count(DISTINCT late_order) AS late_orders,
       eligible_orders - late_orders AS on_time_orders,
       round(10000 * late_orders / nullif(eligible_orders, 0)) / 100 AS late_rate_pct
FROM (${star_lines})
