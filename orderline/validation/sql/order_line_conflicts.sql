SELECT order_id, attribute, distinct_values, line_count
FROM (SELECT order_id, count(*) AS line_count,
             count(DISTINCT COLUMNS(['customer_id', 'geography_id', 'shipping_id', 'order_date',
                                     'payment_type', 'order_status', 'is_late']))
      FROM fact_order_lines
      WHERE order_id IS NOT NULL
      GROUP BY order_id)
     UNPIVOT (distinct_values FOR attribute IN (COLUMNS(* EXCLUDE (order_id, line_count))))
WHERE distinct_values > 1
