WITH orders AS (
    SELECT shipping_mode, max(actual_days) AS actual_days, max(late_order) AS late_order,
           cume_dist() OVER (PARTITION BY shipping_mode ORDER BY max(actual_days)) AS met_share
    FROM (${star_lines})
    WHERE eligible_order IS NOT NULL AND actual_days IS NOT NULL
    GROUP BY shipping_mode, order_id
)
SELECT shipping_mode, actual_days, count(*) AS order_count, count(late_order) AS late_orders, met_share,
       actual_days = min(actual_days) FILTER (met_share >= 0.9) OVER (PARTITION BY shipping_mode)
           AS is_recommended
FROM orders
GROUP BY shipping_mode, actual_days, met_share
