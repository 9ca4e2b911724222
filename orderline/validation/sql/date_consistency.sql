SELECT min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       count(*) - count(order_date) AS missing_order_dates,
       count(*) - count(ship_date) AS missing_ship_dates,
       count(*) FILTER (ship_date < order_date) AS shipped_before_ordered
FROM fact_order_lines
