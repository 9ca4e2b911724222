WITH latest AS (SELECT * EXCLUDE (order_ts, recency) FROM (${ranked_descriptions}) WHERE recency = 1),
     differing AS (SELECT * FROM latest EXCEPT SELECT * FROM dim_customer)
SELECT *, if(customer_id IN (SELECT customer_id FROM dim_customer), 'updated', 'inserted') AS change
FROM differing
UNION ALL
SELECT *, 'unchanged' FROM dim_customer ANTI JOIN differing USING (customer_id)
