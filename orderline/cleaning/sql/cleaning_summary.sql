SELECT count(*) AS row_count,
       40 AS column_count,
       count(*) FILTER (is_cancelled = 1) AS cancelled_lines,
       count(*) FILTER (is_cancelled = 0) AS eligible_lines,
       count(*) FILTER (is_cancelled = 0 AND is_late = 1) AS late_lines,
       round_even(1000 * late_lines / nullif(eligible_lines, 0), 0) / 10 AS late_line_pct
FROM (${clean_order_lines})
