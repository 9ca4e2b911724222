SELECT DISTINCT dense_rank() OVER (ORDER BY market, region, country, state, city) AS geography_id, *
FROM (${staged_destinations})
