WITH ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(profit) OVER best_first AS so_far,
           nullif(greatest(sum(profit) OVER (), 0), 0) AS total
    FROM (SELECT customer_id, count(DISTINCT order_id) AS order_count,
                 coalesce(sum(profit), 0)::DECIMAL(28, 2) AS profit
          FROM fact_order_lines
          WHERE customer_id IS NOT NULL
          GROUP BY customer_id)
    WINDOW best_first AS (ORDER BY profit DESC, customer_id)
)
SELECT customer_id, order_count, profit, position,
       so_far::DOUBLE / total::DOUBLE AS running_share,
       coalesce(so_far - profit < 0.8 * total, false) AS is_core
FROM ranked
