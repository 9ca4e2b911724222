SELECT shipping_mode, eligible_orders, late_orders, eligible_orders - late_orders AS on_time_orders,
       late_rate_pct
FROM (${late_rate_by_shipping_mode})
WHERE NOT is_total AND eligible_orders > 0
