WITH pop AS (
  SELECT area_label AS area,
         CASE WHEN regexp_full_match(trim(human_population_2011), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_extract(trim(human_population_2011), '^[+-]?[0-9]+', 0) AS BIGINT) END AS human_pop
  FROM area_population),
est AS (
  SELECT area_label AS area,
         CASE WHEN regexp_full_match(trim(total_dogs), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(total_dogs) AS DOUBLE) END AS previous_estimate
  FROM prior_dog_estimates),
m AS (SELECT avg(human_pop) AS mu, stddev_samp(human_pop) AS sd FROM pop)
SELECT coalesce(pop.area, est.area) AS area, pop.human_pop, (pop.human_pop - m.mu) / m.sd AS z, est.previous_estimate
FROM pop FULL OUTER JOIN est ON pop.area = est.area CROSS JOIN m
