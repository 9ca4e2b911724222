SELECT CASE WHEN discount_pct IS NULL OR isnan(discount_pct) OR discount_pct < 0 THEN 'unknown'
            WHEN discount_pct > 20 THEN 'over_20'
            WHEN discount_pct > 10 THEN 'up_to_20'
            WHEN discount_pct > 5 THEN 'up_to_10'
            WHEN discount_pct > 0 THEN 'up_to_5'
            ELSE 'none' END AS band,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(COLUMNS(['gross_sales', 'discount', 'net_sales', 'profit'])), 0)::DECIMAL(28, 2),
       units / line_count AS units_per_line,
       coalesce(sum(profit), 0)::DOUBLE / nullif(sum(net_sales), 0)::DOUBLE AS margin
FROM fact_order_lines
GROUP BY band
