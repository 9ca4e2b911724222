WITH twins (kept_column, twin_column) AS (
    VALUES ('customer_id', 'order_customer_id'),
           ('category_id', 'product_category_id'),
           ('product_card_id', 'order_item_cardprod_id'),
           ('order_profit_per_order', 'benefit_per_order'),
           ('product_price', 'order_item_product_price'),
           ('order_item_total', 'sales_per_customer')
), pairs AS (
    SELECT kept_column, twin_column, line,
           max(text) FILTER (column_name = kept_column) AS kept,
           max(text) FILTER (column_name = twin_column) AS twin,
           kept_column NOT LIKE '%_id' AS is_money
    FROM twins LEFT JOIN (${raw_cells}) ON column_name IN (kept_column, twin_column)
    GROUP BY kept_column, twin_column, line
)
SELECT kept_column, twin_column,
       count(*) FILTER (if(is_money, kept::DOUBLE IS DISTINCT FROM twin::DOUBLE,
                           kept IS DISTINCT FROM twin)) AS differing_rows,
       differing_rows = 0 AS is_equal,
       max(abs(kept::DOUBLE - twin::DOUBLE)) FILTER (is_money) AS max_abs_difference
FROM pairs
GROUP BY kept_column, twin_column
