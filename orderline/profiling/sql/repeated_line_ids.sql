WITH contents AS (
    SELECT line,
           max(text) FILTER (column_name = 'order_item_id')::BIGINT AS order_item_id,
           list((column_name, text) ORDER BY column_name) AS content
    FROM (SELECT row_number() OVER () AS line FROM raw_order_lines)
    LEFT JOIN (${raw_cells}) USING (line)
    GROUP BY line
)
SELECT order_item_id, count(*) AS row_count, count(DISTINCT content) AS versions,
       row_count - versions AS duplicate_rows
FROM contents
GROUP BY order_item_id
HAVING count(*) > 1
