WITH geography AS (${extend_dim_geography}),
shipping AS (${extend_dim_shipping}),
sound AS (
    SELECT * FROM (SELECT DISTINCT * FROM staged_lines)
    QUALIFY count(order_item_id) OVER (PARTITION BY order_item_id) = 1
),
incoming AS (
    WITH staged_lines AS (FROM sound), dim_geography AS (FROM geography), dim_shipping AS (FROM shipping)
    SELECT * FROM (${fact_rows})
)
SELECT *, if(line_id IN (SELECT line_id FROM fact_order_lines), 'replaced', 'inserted') AS change
FROM incoming
UNION ALL
SELECT *, 'kept' FROM fact_order_lines ANTI JOIN incoming USING (line_id)
