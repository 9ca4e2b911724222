WITH judged AS (
    SELECT shipping_mode, order_id,
           unnest(['headline', 'every_line_late', 'one_day_of_grace', 'settled_orders_only']) AS rule,
           unnest([bool_or(is_late = 1),
                   bool_and(is_late = 1),
                   count(*) FILTER (is_late = 1 AND delay_days IS DISTINCT FROM 1) > 0,
                   bool_or(is_late = 1) FILTER (
                       coalesce(order_status, '') NOT IN ('PENDING', 'PROCESSING', 'PENDING_PAYMENT'))
           ]) AS verdict
    FROM (${star_lines})
    WHERE eligible_order IS NOT NULL
    GROUP BY shipping_mode, order_id
)
SELECT shipping_mode, rule, count(verdict) AS eligible_orders, count(*) FILTER (verdict) AS late_orders,
       round(10000 * late_orders / nullif(eligible_orders, 0)) / 100 AS late_rate_pct
FROM judged
GROUP BY shipping_mode, rule
