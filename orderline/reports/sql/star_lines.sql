-- Every fact line with its dimension attributes. Counting the distinct values of eligible_order
-- and late_order over any lines gives their eligible and late orders.
SELECT line.*, segment, product, category, department, shipping_mode, market, region, place.country,
       CASE WHEN is_cancelled = 0 THEN order_id END AS eligible_order,
       CASE WHEN is_cancelled = 0 AND is_late = 1 THEN order_id END AS late_order,
       order_date BETWEEN DATE '2015-01-01' AND DATE '2018-12-31' AS in_calendar
FROM fact_order_lines AS line
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_geography AS place USING (geography_id)
LEFT JOIN dim_shipping USING (shipping_id)
