SELECT shipping_mode, is_late, count(DISTINCT order_id) AS eligible_orders,
       coalesce(sum(COLUMNS(['net_sales', 'profit'])), 0)::DECIMAL(28, 2),
       coalesce(sum(profit), 0)::DOUBLE / nullif(sum(net_sales), 0)::DOUBLE AS margin
FROM (SELECT * REPLACE (bool_or(is_late = 1) OVER (PARTITION BY shipping_mode, order_id)::INTEGER AS is_late)
      FROM (${star_lines})
      WHERE eligible_order IS NOT NULL)
GROUP BY shipping_mode, is_late
