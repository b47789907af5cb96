WITH d AS (SELECT CASE WHEN regexp_full_match(trim(total_dogs), '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN CAST(regexp_extract(trim(total_dogs), '^[+-]?[0-9]+', 0) AS BIGINT) END AS v FROM prior_dog_estimates),
     h AS (SELECT CASE WHEN regexp_full_match(trim(human_population_2011), '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN CAST(regexp_extract(trim(human_population_2011), '^[+-]?[0-9]+', 0) AS BIGINT) END AS v FROM area_population),
     ds AS (SELECT CASE WHEN count(*) = count(v) THEN CAST(coalesce(sum(v), 0) AS BIGINT) END AS dogs_total,
                   CAST(coalesce(sum(v), 0) AS BIGINT) AS dogs_known, count(*) - count(v) AS dogs_missing FROM d),
     hs AS (SELECT CASE WHEN count(*) = count(v) THEN CAST(coalesce(sum(v), 0) AS BIGINT) END AS human_total,
                   CAST(coalesce(sum(v), 0) AS BIGINT) AS human_known, count(*) - count(v) AS human_missing FROM h)
SELECT * FROM ds CROSS JOIN hs
