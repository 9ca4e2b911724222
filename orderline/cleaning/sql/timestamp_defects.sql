WITH candidates AS (
    SELECT order_item_id, order_id,
           unnest([
               CASE WHEN order_date_dateorders IS NULL THEN 'missing_order_time'
                    WHEN order_ts IS NULL THEN 'unreadable_order_time' END,
               CASE WHEN shipping_date_dateorders IS NULL THEN 'missing_ship_time'
                    WHEN ship_ts IS NULL THEN 'unreadable_ship_time' END,
               CASE WHEN ship_ts < order_ts THEN 'shipped_before_ordered' END
           ]) AS defect,
           order_text, ship_text
    FROM (${timed_lines})
)
SELECT * FROM candidates WHERE defect IS NOT NULL
