SELECT product_card_id AS product_id,
       max(COLUMNS('^(.*)_name$')) AS '\1',
       max(if(isnan(product_price), NULL, product_price)) AS price
FROM staged_lines
GROUP BY product_card_id
