WITH orders AS (
    SELECT shipping_mode, min(order_date) AS placed, max(ship_date) AS shipped,
           max(scheduled_days) AS scheduled_days
    FROM (${star_lines})
    WHERE eligible_order IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL
    GROUP BY shipping_mode, order_id
)
SELECT shipping_mode, date AS day, count(*) AS open_orders,
       count(*) FILTER (date - placed >= scheduled_days) AS overdue_orders
FROM orders JOIN (${calendar_days}) ON placed <= date AND date < shipped
GROUP BY shipping_mode, date
