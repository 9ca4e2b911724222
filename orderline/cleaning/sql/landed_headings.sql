-- The normalised name at each place of each landed file's header.
SELECT file_id, width, place, trim(regexp_replace(lower(field), '[^0-9a-z]+', '_', 'g'), '_') AS name
FROM (${landed_fields})
WHERE record_number = 1
