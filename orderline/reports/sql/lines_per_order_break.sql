WITH series AS (
    SELECT market, date_trunc('month', order_date)::DATE AS month,
           count(*) / count(DISTINCT order_id) AS ratio
    FROM (${star_lines})
    WHERE in_calendar AND order_id IS NOT NULL AND market IS NOT NULL
    GROUP BY ALL
), splits AS (
    SELECT market, break_month,
           count(*) FILTER (month < break_month) AS months_before,
           count(*) FILTER (month >= break_month) AS months_after,
           avg(ratio) FILTER (month < break_month) AS mean_before,
           avg(ratio) FILTER (month >= break_month) AS mean_after,
           months_before * var_pop(ratio) FILTER (month < break_month)
               + months_after * var_pop(ratio) FILTER (month >= break_month) AS error
    FROM series JOIN (SELECT market, month AS break_month FROM series) USING (market)
    GROUP BY market, break_month
    HAVING months_before >= 2 AND months_after >= 2
)
SELECT DISTINCT ON (market) * EXCLUDE error
FROM splits
QUALIFY error <= min(error) OVER (PARTITION BY market) + 1e-9
ORDER BY market, break_month
