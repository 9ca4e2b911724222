SELECT column_name, distinct_count
FROM (SELECT count(DISTINCT COLUMNS(['order_id', 'customer_id', 'customer_city', 'order_city']))
      FROM raw_order_lines)
     UNPIVOT (distinct_count FOR column_name IN (COLUMNS(*)))
