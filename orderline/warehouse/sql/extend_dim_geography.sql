SELECT *, false AS is_new FROM dim_geography
UNION ALL
SELECT (SELECT coalesce(max(geography_id), 0) FROM dim_geography)
           + row_number() OVER (ORDER BY market, region, country, state, city), *, true
FROM (${staged_destinations} EXCEPT SELECT * EXCLUDE geography_id FROM dim_geography)
