WITH staged_lines AS (SELECT DISTINCT * FROM main.staged_lines)
SELECT * FROM (${fact_rows})
