SELECT order_date, market, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(COLUMNS(['net_sales', 'profit'])), 0)::DECIMAL(28, 2)
FROM (${star_lines})
WHERE order_date IS NOT NULL
GROUP BY order_date, market
