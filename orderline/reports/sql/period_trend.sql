WITH grains (grain, months) AS (VALUES ('month', 1), ('quarter', 3), ('year', 12)),
periods AS (
    SELECT grain, months, date AS period_start
    FROM grains JOIN (${calendar_days}) ON date = date_trunc(grain, date)
), totals AS (
    SELECT grain, months, period_start, count(order_date) AS line_count,
           coalesce(sum(COLUMNS(['net_sales', 'profit'])), 0)::DECIMAL(28, 2),
           coalesce(sum(profit), 0)::DOUBLE / nullif(sum(net_sales), 0)::DOUBLE AS margin,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT eligible_order) AS eligible_orders,
           count(DISTINCT late_order) AS late_orders
    FROM periods
    LEFT JOIN (${star_lines})
           ON order_date >= period_start AND order_date < period_start + to_months(months)
    GROUP BY grain, months, period_start
)
SELECT this.* EXCLUDE months,
       this.net_sales::DOUBLE / nullif(period_ago.net_sales, 0)::DOUBLE - 1 AS prior_period_change,
       this.net_sales::DOUBLE / nullif(year_ago.net_sales, 0)::DOUBLE - 1 AS prior_year_change
FROM totals AS this
LEFT JOIN totals AS period_ago
       ON period_ago.grain = this.grain
      AND period_ago.period_start = this.period_start - to_months(this.months)
LEFT JOIN totals AS year_ago
       ON year_ago.grain = this.grain AND year_ago.period_start = this.period_start - to_months(12)
