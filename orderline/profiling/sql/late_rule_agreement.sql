SELECT delivery_status,
       count(*) FILTER (days_for_shipping_real > days_for_shipment_scheduled) AS late_lines,
       count(*) - late_lines AS not_late_lines
FROM raw_order_lines
WHERE delivery_status IS NOT NULL
GROUP BY delivery_status
