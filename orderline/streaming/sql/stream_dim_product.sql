SELECT product_id, max(COLUMNS(['product', 'category', 'department'])),
       max(if(isnan(price), NULL, price)) AS price
FROM (SELECT * FROM dim_product
      UNION ALL
      SELECT product_card_id, product_name, category_name, department_name, product_price FROM staged_lines)
WHERE product_id IS NOT NULL
GROUP BY product_id
