WITH ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(profit) OVER best_first AS so_far,
           nullif(greatest(sum(profit) OVER (), 0), 0) AS total
    FROM (SELECT category, count(*) AS line_count, coalesce(sum(profit), 0)::DECIMAL(28, 2) AS profit
          FROM (${star_lines})
          GROUP BY category)
    WINDOW best_first AS (ORDER BY profit DESC, category)
)
SELECT category, line_count, profit, position,
       profit::DOUBLE / total::DOUBLE AS profit_share,
       so_far::DOUBLE / total::DOUBLE AS running_share,
       coalesce(so_far - profit < 0.8 * total, false) AS is_core,
       line_count < 30 AS is_small
FROM ranked
