-- The raw lines with their kept text squeezed and NaN as null. The times also stay as they came.
SELECT COLUMNS('_id$|^days_for|quantity$'),
       if(isnan(COLUMNS('^(product_price|sales|order_item_(discount.*|total)|order_profit.*)$')), NULL,
          COLUMNS('^(product_price|sales|order_item_(discount.*|total)|order_profit.*)$')),
       nullif(trim(regexp_replace(
           COLUMNS('^(type|market|order_status|delivery_status)$'
                   || '|_(mode|segment|name|region|country|state|city|dateorders)$'),
           '[\t-\r\x{85}\pZ]+', ' ', 'g')), ''),
       order_date_dateorders AS order_text,
       shipping_date_dateorders AS ship_text
FROM raw_order_lines
