WITH scales (column_name, scale) AS (
    VALUES ('sales', 100), ('order_item_discount_rate', 100), ('order_profit_per_order', 100),
           ('days_for_shipping_real', 100), ('days_for_shipment_scheduled', 100), ('longitude', 10)
), numbers AS (
    SELECT column_name, scale, text::DOUBLE AS number
    FROM scales LEFT JOIN (${raw_cells}) USING (column_name)
), figures AS (
    SELECT column_name, scale, count(number) AS value_count,
           avg(number) AS mean, stddev_samp(number) AS std_dev, min(number) AS min_value,
           quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median,
           quantile_cont(number, 0.75) AS q3, max(number) AS max_value
    FROM numbers
    GROUP BY column_name, scale
)
SELECT column_name, value_count,
       round_even(COLUMNS(* EXCLUDE (column_name, scale, value_count)) * scale, 0) / scale + 0
FROM figures
