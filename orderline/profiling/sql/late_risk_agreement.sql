SELECT late_delivery_risk,
       count(*) FILTER (days_for_shipping_real > days_for_shipment_scheduled) AS late_lines,
       count(*) - late_lines AS not_late_lines
FROM raw_order_lines
WHERE late_delivery_risk IS NOT NULL
GROUP BY late_delivery_risk
