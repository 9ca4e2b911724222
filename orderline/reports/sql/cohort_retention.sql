WITH lines AS (
    SELECT customer_id, order_date, is_late, min(order_date) OVER (PARTITION BY customer_id) AS first_day
    FROM (${star_lines})
    WHERE is_cancelled = 0 AND customer_id IS NOT NULL AND in_calendar
), customers AS (
    SELECT customer_id, date_trunc('month', min(first_day))::DATE AS cohort_month,
           bool_or(order_date = first_day AND is_late = 1)::INTEGER AS first_was_late,
           count(*) OVER (PARTITION BY cohort_month, first_was_late) AS cohort_size
    FROM lines
    GROUP BY customer_id
)
SELECT cohort_month, first_was_late, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM lines JOIN customers USING (customer_id)
GROUP BY cohort_month, first_was_late, months_since, cohort_size
