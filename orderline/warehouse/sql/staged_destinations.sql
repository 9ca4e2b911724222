-- The destination of every staged line, under the dimension's names.
SELECT market, order_region AS region, order_country AS country, order_state AS state, order_city AS city
FROM staged_lines
