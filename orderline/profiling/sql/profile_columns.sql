SELECT column_name, position, data_type, row_count,
       count(text) AS non_null_count,
       row_count - non_null_count AS null_count,
       null_count > 0 AS has_nulls
FROM (SELECT count(*) AS row_count FROM raw_order_lines),
     (${raw_columns}) LEFT JOIN (${raw_cells}) USING (column_name)
GROUP BY column_name, position, data_type, row_count
