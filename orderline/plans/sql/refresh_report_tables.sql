SELECT 'executive_summary' AS table_name, 1 AS page, count(*) AS row_count FROM (${executive_summary})
UNION ALL SELECT 'period_trend', 2, count(*) FROM (${period_trend})
UNION ALL SELECT 'seasonality', 2, count(*) FROM (${seasonality})
UNION ALL SELECT 'lines_per_order_trend', 2, count(*) FROM (${lines_per_order_trend})
UNION ALL SELECT 'category_pareto', 3, count(*) FROM (${category_pareto})
UNION ALL SELECT 'profit_distribution', 3, count(*) FROM (${profit_distribution})
UNION ALL SELECT 'discount_effectiveness', 3, count(*) FROM (${discount_effectiveness})
UNION ALL SELECT 'customer_segment_performance', 4, count(*) FROM (${customer_segment_performance})
UNION ALL SELECT 'geography_performance', 4, count(*) FROM (${geography_performance})
UNION ALL SELECT 'service_level', 5, count(*) FROM (${service_level})
UNION ALL SELECT 'late_rate_by_shipping_mode', 5, count(*) FROM (${late_rate_by_shipping_mode})
UNION ALL SELECT 'margin_vs_service', 5, count(*) FROM (${margin_vs_service})
UNION ALL SELECT 'status_distribution', 5, count(*) FROM (${status_distribution})
UNION ALL SELECT 'status_delivery_conflicts', 5, count(*) FROM (${status_delivery_conflicts})
