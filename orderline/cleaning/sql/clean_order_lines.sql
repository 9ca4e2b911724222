WITH kept AS (
    SELECT order_item_id, order_id, type, order_status, delivery_status, shipping_mode,
           days_for_shipping_real AS actual_days, days_for_shipment_scheduled AS scheduled_days,
           order_ts, ship_ts,
           customer_id, customer_segment, customer_city, customer_state, customer_country,
           product_card_id, product_name, category_id, category_name, department_name,
           round_even(product_price * 100, 0) / 100 + 0 AS product_price,
           market, order_region, order_country, order_state, order_city, order_item_quantity,
           round_even(sales * 100, 0) / 100 + 0 AS sales,
           round_even(order_item_discount * 100, 0) / 100 + 0 AS order_item_discount,
           order_item_discount_rate,
           round_even(order_item_total * 100, 0) / 100 + 0 AS order_item_total,
           round_even(order_profit_per_order * 100, 0) / 100 + 0 AS order_profit_per_order
    FROM (${timed_lines})
)
SELECT *,
       if(order_status IN ('CANCELED', 'SUSPECTED_FRAUD'), 1, 0) AS is_cancelled,
       if(order_status = 'SUSPECTED_FRAUD', 1, 0) AS is_fraud,
       actual_days - scheduled_days AS delay_days,
       if(actual_days > scheduled_days, 1, 0) AS is_late,
       round_even(order_item_discount_rate * 100 * 10, 0) / 10 + 0 AS discount_pct,
       round_even(order_profit_per_order / nullif(order_item_total, 0) * 10000, 0) / 10000 + 0 AS margin,
       if(order_profit_per_order < 0, 1, 0) AS is_loss,
       date_trunc('month', order_ts)::TIMESTAMP AS order_month
FROM kept
