WITH landed_files AS (SELECT min(file_id) AS file_id, content FROM main.landed_files GROUP BY content)
SELECT * FROM (${clean_order_export})
