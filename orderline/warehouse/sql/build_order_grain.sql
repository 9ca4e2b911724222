SELECT order_id,
       min(customer_id) AS customer_id, min(geography_id) AS geography_id,
       min(shipping_id) AS shipping_id, min(payment_type) AS payment_type,
       min(order_date) AS order_date,
       count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(COLUMNS(['net_sales', 'profit'])), 0)::DECIMAL(28, 2),
       max(COLUMNS(['ship_date', 'actual_days', 'scheduled_days'])) FILTER (is_cancelled = 0),
       bool_or(is_cancelled = 0)::INTEGER AS is_eligible,
       bool_or(is_cancelled = 0 AND is_late = 1)::INTEGER AS is_late,
       bool_or(is_fraud = 1)::INTEGER AS is_fraud
FROM fact_order_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
