WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0), lv AS (SELECT DISTINCT run_id, dimension, idx, label FROM model_levels), nd AS (SELECT k.run_id, k.chain, k.iteration, l.label AS area, k.value FROM kept k
            JOIN lv l ON l.run_id = k.run_id AND l.dimension = 'area'
             AND l.idx = CAST(regexp_extract(k.parameter, '^N_i\[([0-9]+)\]$', 1) AS INTEGER)
            WHERE regexp_full_match(k.parameter, 'N_i\[[0-9]+\]')), pop AS (SELECT area_label AS area,
       CASE WHEN regexp_full_match(trim(human_population_2011), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_extract(trim(human_population_2011), '^[+-]?[0-9]+', 0) AS BIGINT) END AS human_pop
       FROM area_population), est AS (SELECT area_label AS area,
       CASE WHEN regexp_full_match(trim(total_dogs), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(total_dogs) AS DOUBLE) END AS previous_estimate
       FROM prior_dog_estimates), areas AS (SELECT DISTINCT run_id, label AS area FROM lv WHERE dimension = 'area'), r AS (SELECT run_id, area, value, row_number() OVER (PARTITION BY run_id, area ORDER BY value) AS pos,
                  count(*) OVER (PARTITION BY run_id, area) AS n FROM nd),
g AS (SELECT *, greatest(1, least(n - 1, CAST(round_even(CAST(0.95 AS DOUBLE) * n, 0) AS BIGINT))) AS gap FROM r),
pairs AS (SELECT a.run_id, a.area, a.pos, a.value AS lo, b.value AS hi,
                 row_number() OVER (PARTITION BY a.run_id, a.area ORDER BY b.value - a.value, a.pos) AS best
          FROM g a JOIN r b ON a.run_id = b.run_id AND a.area = b.area AND b.pos = a.pos + a.gap),
hpd AS (SELECT run_id, area, lo AS lower95, hi AS upper95 FROM pairs WHERE best = 1),
mean AS (SELECT run_id, area, avg(value) AS posterior_mean FROM nd GROUP BY ALL),
mh AS (SELECT areas.run_id, areas.area, mean.posterior_mean, hpd.lower95, hpd.upper95 FROM areas
       LEFT JOIN mean USING (run_id, area) LEFT JOIN hpd USING (run_id, area)),
raw AS (SELECT postcode_area AS area, count(*) AS raw_data FROM dog_register WHERE postcode_area IS NOT NULL GROUP BY ALL)
SELECT mh.run_id, mh.area, mh.posterior_mean, mh.lower95, mh.upper95, CAST(coalesce(raw.raw_data, 0) AS BIGINT) AS raw_data,
       est.previous_estimate, pop.human_pop
FROM mh LEFT JOIN raw USING (area) LEFT JOIN est USING (area) LEFT JOIN pop USING (area)
