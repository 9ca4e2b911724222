WITH deviations AS (
    SELECT category, product_id,
           min(discount_pct) OVER same_product < max(discount_pct) OVER same_product AS varies,
           discount_pct - avg(discount_pct) OVER same_product AS discount,
           quantity - avg(quantity) OVER same_product AS units_per_point,
           profit::DOUBLE - avg(profit::DOUBLE) OVER same_product AS profit_per_point
    FROM fact_order_lines LEFT JOIN dim_product USING (product_id)
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND profit IS NOT NULL AND isfinite(discount_pct)
    WINDOW same_product AS (PARTITION BY product_id)
), slopes AS (
    SELECT category, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
           sum(discount * COLUMNS('_per_point')) FILTER (varies) / sum(discount * discount) FILTER (varies)
    FROM deviations
    GROUP BY category
)
SELECT category, line_count, product_count,
       if(abs(COLUMNS('_per_point')) <= 1e-9, 0, COLUMNS('_per_point'))
FROM slopes
