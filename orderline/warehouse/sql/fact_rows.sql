-- The staged lines that have a row in dim_geography and dim_shipping, as fact rows.
SELECT order_item_id AS line_id, order_id, customer_id, product_card_id AS product_id,
       geography_id, shipping_id, order_ts::DATE AS order_date, ship_ts::DATE AS ship_date,
       type AS payment_type, order_status, delivery_status, order_item_quantity AS quantity,
       gross_sales, discount, discount_pct, net_sales, profit, margin,
       actual_days, scheduled_days, delay_days, is_late, is_cancelled, is_fraud, is_loss
FROM (SELECT *, COLUMNS('^order_(region|country|state|city)$') AS '\1' FROM (${staged_amounts}))
JOIN dim_geography USING (market, region, country, state, city)
JOIN dim_shipping USING (shipping_mode)
