WITH days AS (
    SELECT customer_id, segment, city, state, country, order_ts::DATE AS valid_from
    FROM (${ranked_descriptions})
    WHERE order_ts IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY customer_id, valid_from)
), changes AS (
    SELECT * FROM days
    QUALIFY [segment, city, state, country] IS DISTINCT FROM
            lag([segment, city, state, country]) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, row_number() OVER in_time::INTEGER AS version, segment, city, state, country,
       valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
