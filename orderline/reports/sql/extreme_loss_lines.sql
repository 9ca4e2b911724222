WITH lines AS (
    SELECT *, quantile_cont(profit::DECIMAL(28, 4), [0.25, 0.75]) OVER (PARTITION BY category) AS q,
           q[1] - 3 * (q[2] - q[1]) AS fence
    FROM (${star_lines})
)
SELECT line_id, order_id, category, profit, fence::DOUBLE AS fence
FROM lines
WHERE profit < least(lines.fence, 0)
