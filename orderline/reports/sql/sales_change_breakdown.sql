WITH months AS (
    SELECT market, date_trunc('month', order_date)::DATE AS month_start, count(*) AS lines,
           count(DISTINCT order_id) AS orders, coalesce(sum(net_sales), 0) AS sales
    FROM (${star_lines})
    WHERE in_calendar AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT this.market, this.month_start, this.sales::DECIMAL(28, 2) AS net_sales,
       (this.sales - prior.sales)::DECIMAL(28, 2) AS sales_change,
       prior.sales::DOUBLE * (this.orders / prior.orders - 1) AS from_order_count,
       prior.sales::DOUBLE * (this.lines / prior.lines - this.orders / prior.orders) AS from_order_size,
       this.sales::DOUBLE - prior.sales::DOUBLE * this.lines / prior.lines AS from_line_value
FROM months AS this
JOIN months AS prior
  ON prior.market IS NOT DISTINCT FROM this.market AND prior.month_start = this.month_start - to_months(1)
