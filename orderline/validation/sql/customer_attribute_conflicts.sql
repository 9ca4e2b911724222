WITH described AS (
    SELECT customer_id, [customer_segment, customer_city, customer_state, customer_country] AS variant
    FROM staged_lines
)
SELECT customer_id, count(DISTINCT variant) AS variants, count(*) AS line_count,
       bool_and(variant IS DISTINCT FROM [segment, city, state, country]) AS is_mixed
FROM described JOIN (${build_dim_customer}) USING (customer_id)
GROUP BY customer_id
HAVING variants > 1
