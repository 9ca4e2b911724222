SELECT department, category, count(*) AS line_count,
       sum(greatest(profit, 0))::DECIMAL(28, 2) AS gains,
       sum(least(profit, 0))::DECIMAL(28, 2) AS losses,
       coalesce(sum(profit), 0)::DECIMAL(28, 2) AS profit,
       count(*) FILTER (profit < 0) / count(*) AS loss_line_share,
       quantile_cont(profit::DOUBLE, 0.25) AS q1,
       quantile_cont(profit::DOUBLE, 0.5) AS median,
       quantile_cont(profit::DOUBLE, 0.75) AS q3
FROM (${star_lines})
GROUP BY department, category
