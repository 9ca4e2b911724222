SELECT 'staging' AS side, count(*) AS row_count, sum(order_item_quantity)::BIGINT AS units,
       sum(COLUMNS(['gross_sales', 'net_sales', 'profit']))::DECIMAL(28, 2)
FROM (${staged_amounts})
UNION ALL
SELECT 'fact', count(*), sum(quantity)::BIGINT,
       sum(COLUMNS(['gross_sales', 'net_sales', 'profit']))::DECIMAL(28, 2)
FROM (${build_fact})
