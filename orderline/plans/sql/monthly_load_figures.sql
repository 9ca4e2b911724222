-- Per order month and segment, the figures of the star in the tables lines, customers, products,
-- destinations and modes.
SELECT date_trunc('month', order_date)::DATE AS month_start, segment, count(*) AS line_count,
       coalesce(sum(net_sales), 0)::DECIMAL(28, 2) AS net_sales,
       count(DISTINCT order_id) FILTER (is_cancelled = 0) AS eligible_orders,
       count(DISTINCT order_id) FILTER (is_cancelled = 0 AND is_late = 1) AS late_orders,
       count(*) FILTER (customers.customer_id IS NULL OR products.product_id IS NULL
                        OR destinations.geography_id IS NULL OR modes.shipping_id IS NULL) AS orphan_rows
FROM lines
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN destinations USING (geography_id)
LEFT JOIN modes USING (shipping_id)
GROUP BY ALL
