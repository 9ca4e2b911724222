-- The expected fields of the full-width records of usable files, each with its kind.
SELECT file_id, record_number, column_name, data_type,
       CASE WHEN field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN 'missing'
            WHEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
                THEN 'whole'
            WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'fraction'
            ELSE 'text' END AS kind,
       if(kind = 'missing', NULL, field) AS text
FROM (${landed_fields})
JOIN (${landed_headings}) USING (file_id, width, place)
JOIN (${raw_columns}) ON name = column_name
WHERE record_number > 1 AND file_id IN (SELECT file_id FROM (${check_export_headers}) WHERE passed)
