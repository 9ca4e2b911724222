-- The sound records of the landed files, typed, each with its place.
WITH records AS (
    SELECT file_id, record_number,
           json_group_object(column_name, if(is_readable, text, NULL)) AS record
    FROM (SELECT *, kind = 'missing' OR CASE data_type
                        WHEN 'int' THEN kind = 'whole' AND try_cast(text AS INTEGER) IS NOT NULL
                        WHEN 'bigint' THEN kind = 'whole'
                        WHEN 'double' THEN kind <> 'text'
                        ELSE true END AS is_readable
          FROM (${landed_values}))
    GROUP BY file_id, record_number
    HAVING bool_and(is_readable)
)
SELECT file_id, record_number,
       unnest(cast_to_type(record, (SELECT first(line) FROM main.raw_order_lines AS line)))
FROM records
