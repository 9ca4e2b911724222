SELECT (3 - bit_count(grouping(market, region, country)))::INTEGER AS depth, market, region, country,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(COLUMNS(['gross_sales', 'discount', 'net_sales', 'profit'])), 0)::DECIMAL(28, 2),
       coalesce(sum(profit), 0)::DOUBLE / nullif(sum(net_sales), 0)::DOUBLE AS margin
FROM (${star_lines})
GROUP BY ROLLUP (market, region, country)
HAVING count(*) > 0
