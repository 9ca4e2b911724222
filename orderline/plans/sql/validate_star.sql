WITH dim_customer AS (${build_dim_customer}),
dim_product AS (${build_dim_product}),
dim_geography AS (${build_dim_geography}),
dim_shipping AS (${build_dim_shipping}),
fact_order_lines AS (${fact_rows}),
checks (check_name, block, found) AS (
    SELECT 'empty_tables', 1, count(*) FROM (${table_volumes}) WHERE row_count = 0
    UNION ALL
    SELECT 'duplicate_lines', 2, count(*) - count(DISTINCT line_id) FROM fact_order_lines
    UNION ALL
    SELECT replace(measure, 'row_count', 'rows') || '_gap', 3,
           coalesce(sum(if(side = 'staging', amount, -amount)), 0)
    FROM (${reconcile_totals}) UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE side)))
    GROUP BY measure
    UNION ALL
    SELECT replace(dimension[5:], 'date', 'order_date') || '_orphans', 4, orphan_rows
    FROM (${referential_integrity})
    UNION ALL
    SELECT unnest(['missing_order_date', 'missing_ship_date', 'shipped_before_ordered']), 5,
           unnest([missing_order_dates, missing_ship_dates, shipped_before_ordered])
    FROM (${date_consistency})
)
SELECT check_name, block, found::DECIMAL(28, 2) AS found, found = 0 AS passed FROM checks
