WITH located AS (
    SELECT latitude, longitude, unnest(['buyer', 'destination']) AS place,
           unnest([[customer_country, customer_state, customer_city],
                   [market, order_region, order_country, order_state, order_city]]) AS names
    FROM raw_order_lines
    WHERE isfinite(latitude) AND isfinite(longitude)
), distances AS (
    SELECT place, names,
           (latitude - avg(latitude) OVER same_place) ** 2
               + (longitude - avg(longitude) OVER same_place) ** 2 AS squared
    FROM located
    WHERE list_count(names) = len(names)
    WINDOW same_place AS (PARTITION BY place, names)
)
SELECT place, count(DISTINCT names) AS place_count, count(names) AS line_count,
       sqrt(avg(squared)) AS spread_degrees
FROM (SELECT unnest(['buyer', 'destination']) AS place) LEFT JOIN distances USING (place)
GROUP BY place
