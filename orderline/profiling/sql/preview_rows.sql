SELECT row_number() OVER (
           ORDER BY order_item_id, order_id, order_date_dateorders, order_status, product_name,
                    if(isnan(sales), NULL, sales))::INTEGER AS position,
       order_item_id, order_id, order_date_dateorders, order_status, product_name,
       if(isnan(sales), NULL, sales) AS sales
FROM raw_order_lines
QUALIFY position <= 5
