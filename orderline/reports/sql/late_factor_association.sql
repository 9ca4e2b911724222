WITH orders AS (
    SELECT is_late, shipping_mode, market, region, place.country, segment, payment_type,
           month(order_date)::VARCHAR AS month
    FROM (${build_order_grain})
    LEFT JOIN dim_shipping USING (shipping_id)
    LEFT JOIN dim_geography AS place USING (geography_id)
    LEFT JOIN dim_customer USING (customer_id)
    WHERE is_eligible = 1
), cells AS (
    SELECT factor, level, unnest([0, 1]) AS is_late,
           unnest([count(*) FILTER (is_late = 0), count(*) FILTER (is_late = 1)]) AS observed
    FROM orders UNPIVOT (level FOR factor IN (COLUMNS(* EXCLUDE is_late)))
    GROUP BY factor, level
), expectations AS (
    SELECT *, sum(observed) OVER (PARTITION BY factor, level)
              * sum(observed) OVER (PARTITION BY factor, is_late)
              / sum(observed) OVER (PARTITION BY factor) AS expected
    FROM cells
)
SELECT factor, coalesce(sum(observed), 0)::BIGINT AS order_count, count(DISTINCT level) AS level_count,
       CASE WHEN level_count > 1 AND min(expected) > 0
            THEN sum((observed - expected) ** 2 / nullif(expected, 0)) END AS chi_square,
       sqrt(chi_square / nullif(order_count, 0)) AS cramers_v
FROM (SELECT unnest(['shipping_mode', 'market', 'region', 'country', 'segment', 'payment_type', 'month'])
             AS factor)
LEFT JOIN expectations USING (factor)
GROUP BY factor
