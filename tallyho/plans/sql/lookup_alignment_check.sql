WITH s AS (
  SELECT postcode_area AS area, 'register' AS src FROM dog_register WHERE postcode_area IS NOT NULL
  UNION ALL SELECT area_label, 'population' FROM area_population
  UNION ALL SELECT area_label, 'estimates' FROM prior_dog_estimates
  UNION ALL SELECT label, 'model' FROM model_levels WHERE dimension = 'area')
SELECT area,
       count(*) FILTER (WHERE src = 'register') AS register_rows,
       count(*) FILTER (WHERE src = 'population') > 0 AS in_population,
       count(*) FILTER (WHERE src = 'estimates') > 0 AS in_estimates,
       count(*) FILTER (WHERE src = 'model') > 0 AS in_model,
       count(*) FILTER (WHERE src = 'population') AS population_rows,
       count(*) FILTER (WHERE src = 'estimates') AS estimate_rows
FROM s WHERE area IS NOT NULL GROUP BY area
