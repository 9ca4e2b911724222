-- One row per field of every non-blank record of the landed files. The header is record 1.
WITH texts AS (
    -- A blob prints its unusual bytes as \xHH, and Latin-1 bytes are their own code points.
    SELECT file_id, ('"' || replace(content::VARCHAR, '\x', '\u00') || '"')::JSON ->> '$' AS text
    FROM landed_files
), files AS (
    SELECT file_id,
           [rtrim(line, chr(13))
            FOR line IN regexp_extract_all(text, '(?:"[^"]*"|[^"\n])+')
            IF regexp_matches(line, '[^ \t\r]')] AS records
    FROM texts
), records AS (
    SELECT file_id,
           generate_subscripts(records, 1) AS record_number,
           regexp_extract_all(',' || unnest(records), ',((?:"[^"]*")+|[^,]*)', 1) AS fields
    FROM files
), fields AS (
    SELECT file_id, record_number, len(fields) AS width,
           generate_subscripts(fields, 1) AS place, unnest(fields) AS field
    FROM records
)
SELECT * REPLACE (if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) AS field)
FROM fields
