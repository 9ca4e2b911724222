SELECT * FROM dim_shipping
UNION ALL
SELECT (SELECT coalesce(max(shipping_id), 0) FROM dim_shipping)
           + row_number() OVER (ORDER BY shipping_mode), *
FROM (SELECT shipping_mode FROM staged_lines EXCEPT SELECT shipping_mode FROM dim_shipping)
