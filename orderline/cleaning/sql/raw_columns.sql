-- The name, place and type of each raw column.
SELECT column_name,
       row_number() OVER ()::INTEGER AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type
FROM (DESCRIBE main.raw_order_lines)
