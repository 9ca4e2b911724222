WITH accepted AS MATERIALIZED (${accepted_records}),
raw_order_lines AS (
    -- Cleaning keeps the category id, so that column carries each record's number through it.
    SELECT * EXCLUDE (file_id, record_number) REPLACE (file_id * 1000000000 + record_number AS category_id)
    FROM accepted
), kept AS (
    SELECT file_id, name, min(place) AS place
    FROM (${landed_headings})
    WHERE name <> ''
      AND name NOT IN (SELECT column_name FROM (DESCRIBE main.raw_order_lines))
      AND name NOT IN (SELECT column_name FROM (DESCRIBE main.staged_lines))
    GROUP BY ALL HAVING count(*) = 1
), extras AS (
    SELECT file_id * 1000000000 + record_number AS category_id, name AS extra_column,
           trim(regexp_replace(field, '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS extra_value
    FROM (${landed_fields}) JOIN kept USING (file_id, place)
    WHERE field NOT IN ('NA', 'N/A', 'NULL', 'null', 'NaN') AND extra_value <> ''
)
SELECT order_item_id, order_id, order_ts, order_item_total, extra_column, extra_value
FROM (${clean_order_lines}) LEFT JOIN extras USING (category_id)
