SELECT order_month, count(*) AS source_rows, count(*) AS loaded_rows,
       min(order_ts) AS first_order_ts, max(ship_ts) AS last_ship_ts,
       coalesce(sum(net_sales), 0)::DECIMAL(28, 2) AS net_sales,
       coalesce(sum(length(product_name)), 0)::BIGINT AS name_chars
FROM (${staged_amounts})
GROUP BY order_month
