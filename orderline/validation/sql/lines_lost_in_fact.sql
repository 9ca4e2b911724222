SELECT order_item_id, order_id,
       concat_ws(',',
                 CASE WHEN market IS NULL THEN 'market' END,
                 CASE WHEN order_region IS NULL THEN 'order_region' END,
                 CASE WHEN order_country IS NULL THEN 'order_country' END,
                 CASE WHEN order_state IS NULL THEN 'order_state' END,
                 CASE WHEN order_city IS NULL THEN 'order_city' END,
                 CASE WHEN shipping_mode IS NULL THEN 'shipping_mode' END) AS null_columns,
       net_sales, profit
FROM (${staged_amounts})
WHERE null_columns <> ''
