SELECT grouping(shipping_mode) = 1 AS is_total, shipping_mode,
       count(DISTINCT eligible_order) AS eligible_orders,
       count(DISTINCT late_order) AS late_orders,
       round(10000 * late_orders / nullif(eligible_orders, 0)) / 100 AS late_rate_pct
FROM (${star_lines})
GROUP BY ROLLUP (shipping_mode)
