SELECT order_count, eligible_orders, late_orders, on_time_orders, late_rate_pct
FROM (${executive_summary})
