SELECT date, year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter,
       month(date)::INTEGER AS month, strftime(date, '%Y-%m') AS year_month,
       count(order_ts) AS line_count
FROM (${calendar_days}) LEFT JOIN staged_lines ON order_ts::DATE = date
GROUP BY date
