SELECT *, line_count / order_count AS lines_per_order,
       net_sales::DOUBLE / line_count AS sales_per_line,
       net_sales::DOUBLE / order_count AS sales_per_order
FROM (SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS line_count,
             count(DISTINCT order_id) AS order_count,
             coalesce(sum(net_sales), 0)::DECIMAL(28, 2) AS net_sales
      FROM (${star_lines})
      WHERE in_calendar AND order_id IS NOT NULL
      GROUP BY month_start)
