SELECT column_name,
       count(*) FILTER (kind = 'missing') AS missing_fields,
       count(*) FILTER (kind = 'whole') AS whole_fields,
       count(*) FILTER (kind = 'fraction') AS fraction_fields,
       count(*) FILTER (kind = 'text') AS text_fields,
       CASE WHEN text_fields > 0 OR whole_fields + fraction_fields = 0 THEN 'string'
            WHEN fraction_fields > 0 THEN 'double'
            ELSE 'bigint' END AS inferred_type
FROM (${raw_columns}) LEFT JOIN (${landed_values}) USING (column_name)
GROUP BY column_name
