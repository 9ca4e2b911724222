WITH staged_lines AS MATERIALIZED (${clean_order_lines})
SELECT 'staging' AS table_name, count(*) AS row_count, count(DISTINCT order_item_id) AS distinct_keys,
       coalesce(sum(net_sales), 0)::DECIMAL(28, 2) AS net_sales
FROM (${staged_amounts})
UNION ALL
SELECT table_name, row_count, row_count - null_keys - repeated_keys,
       CASE WHEN table_name = 'fact_order_lines'
            THEN (SELECT coalesce(sum(net_sales), 0)::DECIMAL(28, 2) FROM (${build_fact})) END
FROM (${publish_star})
