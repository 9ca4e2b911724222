WITH lanes AS (
    SELECT shipping_id, shipping_mode, geography_id, country, city,
           count(DISTINCT order_id) AS n, count(DISTINCT order_id) FILTER (is_late = 1) AS late
    FROM fact_order_lines JOIN dim_geography USING (geography_id) JOIN dim_shipping USING (shipping_id)
    WHERE is_cancelled = 0 AND order_id IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT *, late / n AS p, 1.96::DOUBLE AS z,
           (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
               AS lower_bound
    FROM lanes
    WHERE late > 0
)
SELECT shipping_id,
       row_number() OVER (PARTITION BY shipping_id ORDER BY lower_bound DESC, geography_id)::INTEGER
           AS position,
       shipping_mode, geography_id, country, city, n AS eligible_orders, late AS late_orders, lower_bound
FROM scored
QUALIFY position <= 20
