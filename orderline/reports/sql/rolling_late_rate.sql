WITH orders AS (
    SELECT market, order_date, is_late
    FROM (${build_order_grain}) LEFT JOIN dim_geography USING (geography_id)
    WHERE is_eligible = 1 AND order_date BETWEEN DATE '2015-01-01' AND DATE '2018-12-31'
), days AS (
    SELECT list(date) FROM (${calendar_days})
    WHERE date BETWEEN (SELECT min(order_date) FROM orders) AND (SELECT max(order_date) FROM orders)
), market_days AS (
    SELECT market, unnest((FROM days)) AS day FROM (SELECT DISTINCT market FROM orders)
)
SELECT market_days.market, day,
       count(order_date) AS eligible_orders,
       count(*) FILTER (is_late = 1) AS late_orders,
       round(10000 * late_orders / nullif(eligible_orders, 0)) / 100 AS late_rate_pct
FROM market_days
LEFT JOIN orders ON orders.market IS NOT DISTINCT FROM market_days.market
                AND order_date BETWEEN day - 27 AND day
GROUP BY market_days.market, day
