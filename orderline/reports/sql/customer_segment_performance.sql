SELECT *, profit::DOUBLE / nullif(net_sales, 0)::DOUBLE AS margin,
       net_sales::DOUBLE / nullif(sum(net_sales) OVER (), 0)::DOUBLE AS sales_share
FROM (SELECT segment, count(DISTINCT customer_id) AS customer_count, count(*) AS line_count,
             count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
             coalesce(sum(COLUMNS(['gross_sales', 'discount', 'net_sales', 'profit'])), 0)::DECIMAL(28, 2)
      FROM (${star_lines})
      GROUP BY segment)
