SELECT customer_id, max(COLUMNS('^customer_(segment|city|state|country)$')) AS '\1'
FROM staged_lines
GROUP BY customer_id
