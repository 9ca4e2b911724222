WITH contents AS (
    SELECT column_name, position, data_type, row_count, null_count,
           count(DISTINCT text) AS distinct_count,
           list((line, text) ORDER BY line) AS content
    FROM (${profile_columns}) LEFT JOIN (${raw_cells}) USING (column_name)
    GROUP BY ALL
), judged AS (
    SELECT *,
           first(column_name) OVER (PARTITION BY data_type, content ORDER BY position) AS original,
           CASE WHEN null_count = row_count THEN 'empty'
                WHEN null_count > 0.8 * row_count THEN 'mostly_empty'
                WHEN distinct_count = 1 THEN 'constant'
                WHEN original <> column_name THEN 'copy' END AS reason
    FROM contents
)
SELECT column_name, reason, CASE WHEN reason = 'copy' THEN original END AS copy_of, null_count
FROM judged
WHERE reason IS NOT NULL AND row_count > 0
