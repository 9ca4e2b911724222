WITH months AS (
    SELECT year(order_date), month(order_date)::INTEGER AS month, coalesce(sum(net_sales), 0) AS sales
    FROM (${star_lines})
    WHERE in_calendar
    GROUP BY ALL
)
SELECT month, count(*) AS months_observed, sum(sales)::DOUBLE / count(*) AS mean_net_sales,
       mean_net_sales / (SELECT nullif(sum(sales), 0)::DOUBLE / count(*) FROM months) AS seasonal_index
FROM months
GROUP BY month
