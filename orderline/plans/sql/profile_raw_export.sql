WITH raw_order_lines AS MATERIALIZED (SELECT * EXCLUDE file_id FROM (${read_raw_csv})),
sizes AS (
    SELECT count(*) AS row_count,
           51 AS column_count,
           count(*) - count(DISTINCT line) AS duplicate_rows,
           count(*) = count(DISTINCT [order_item_id]) AS line_id_unique,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS customer_count
    FROM raw_order_lines AS line
)
SELECT * FROM sizes POSITIONAL JOIN (${line_shares}) POSITIONAL JOIN (${timestamp_period_check})
