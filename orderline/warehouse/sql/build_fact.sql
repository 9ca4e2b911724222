WITH dim_geography AS (${build_dim_geography}), dim_shipping AS (${build_dim_shipping})
SELECT * FROM (${fact_rows})
