-- Every value of the raw lines as text, with its row and column. Nulls and NaN have no row.
SELECT line, column_name, text
FROM (SELECT row_number() OVER () AS line, COLUMNS(*)::VARCHAR FROM raw_order_lines)
     UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE line)))
JOIN (${raw_columns}) USING (column_name)
WHERE data_type <> 'double' OR text NOT IN ('nan', '-nan')
