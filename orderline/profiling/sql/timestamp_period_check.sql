SELECT min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       count(*) FILTER (ship_ts < order_ts) AS shipped_before_ordered
FROM (${timed_lines})
