-- The squeezed lines with their two times read.
SELECT *,
       CASE WHEN regexp_full_match(order_date_dateorders, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?')
            THEN try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') END AS order_ts,
       CASE WHEN regexp_full_match(shipping_date_dateorders, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?')
            THEN try_strptime(shipping_date_dateorders, '%m/%d/%Y %H:%M') END AS ship_ts
FROM (${squeezed_lines})
