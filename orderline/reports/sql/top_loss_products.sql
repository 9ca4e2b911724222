SELECT market, row_number() OVER (PARTITION BY market ORDER BY losses, product_id)::INTEGER AS position,
       * EXCLUDE market
FROM (SELECT market, product_id, product, count(*) FILTER (profit < 0) AS loss_lines,
             sum(least(profit, 0))::DECIMAL(28, 2) AS losses, sum(profit)::DECIMAL(28, 2) AS profit
      FROM (${star_lines})
      GROUP BY market, product_id, product)
WHERE product_id IS NOT NULL AND loss_lines > 0
QUALIFY position <= 10
