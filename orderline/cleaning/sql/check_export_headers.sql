WITH headers AS (
    SELECT file_id, coalesce(list(name) FILTER (name IS NOT NULL), []) AS names
    FROM landed_files LEFT JOIN (${landed_headings}) USING (file_id)
    GROUP BY file_id
), faults AS (
    SELECT file_id,
           len(names)::INTEGER AS column_count,
           [name FOR name IN expected IF NOT list_contains(names, name)] AS missing,
           [name FOR name IN list_distinct(names) IF NOT list_contains(expected, name)] AS unexpected,
           [name FOR name IN expected IF len([n FOR n IN names IF n = name]) > 1] AS clashing
    FROM headers, (SELECT list(column_name) AS expected FROM (${raw_columns}))
)
SELECT file_id, column_count,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing,
       coalesce(array_to_string(list_sort(unexpected), ','), '') AS unexpected,
       coalesce(array_to_string(list_sort(clashing), ','), '') AS clashing,
       len(faults.missing) + len(faults.clashing) = 0 AS passed
FROM faults
