(WITH lines AS (FROM fact_order_lines), customers AS (FROM dim_customer), products AS (FROM dim_product),
      destinations AS (FROM dim_geography), modes AS (FROM dim_shipping)
 SELECT 'before' AS phase, * FROM (${monthly_load_figures}))
UNION ALL
(WITH lines AS (${merge_fact_lines}), customers AS (${upsert_dim_customer}),
      products AS (${stream_dim_product}), destinations AS (${extend_dim_geography}),
      modes AS (${extend_dim_shipping})
 SELECT 'after', * FROM (${monthly_load_figures}))
