WITH lines AS (
    SELECT 'stored' AS side, line_id, order_id, customer_id, product_id, order_date, ship_date,
           payment_type, order_status, delivery_status, quantity, gross_sales, discount, net_sales,
           profit, actual_days, scheduled_days
    FROM fact_order_lines
    UNION ALL
    SELECT 'staged', order_item_id, order_id, customer_id, product_card_id, order_ts::DATE,
           ship_ts::DATE, type, order_status, delivery_status, order_item_quantity, gross_sales,
           discount, net_sales, profit, actual_days, scheduled_days
    FROM (${staged_amounts})
), cells AS (
    SELECT DISTINCT *
    FROM (SELECT side, line_id, COLUMNS(* EXCLUDE (side, line_id))::VARCHAR FROM lines)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (side, line_id))))
)
SELECT line_id, column_name, kept.text AS stored_value, staged.text AS staged_value
FROM cells AS kept JOIN cells AS staged USING (line_id, column_name)
WHERE kept.side = 'stored' AND staged.side = 'staged' AND kept.text IS DISTINCT FROM staged.text
