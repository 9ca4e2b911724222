-- The staged lines with exact money: each double's shortest decimal form, rounded to the cent.
SELECT *,
       try_cast(sales::VARCHAR AS DECIMAL(18, 2)) AS gross_sales,
       try_cast(order_item_discount::VARCHAR AS DECIMAL(18, 2)) AS discount,
       try_cast(order_item_total::VARCHAR AS DECIMAL(18, 2)) AS net_sales,
       try_cast(order_profit_per_order::VARCHAR AS DECIMAL(18, 2)) AS profit
FROM staged_lines
