SELECT row_number() OVER (ORDER BY first_line_id, product_price)::INTEGER AS position, *
FROM (SELECT if(isnan(product_price), NULL, product_price) AS product_price,
             min(order_item_id) AS first_line_id
      FROM raw_order_lines
      WHERE order_item_id IS NOT NULL
      GROUP BY 1)
QUALIFY position <= 5
