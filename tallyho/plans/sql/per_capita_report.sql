WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0), lv AS (SELECT DISTINCT run_id, dimension, idx, label FROM model_levels), nd AS (SELECT k.run_id, k.chain, k.iteration, l.label AS area, k.value FROM kept k
            JOIN lv l ON l.run_id = k.run_id AND l.dimension = 'area'
             AND l.idx = CAST(regexp_extract(k.parameter, '^N_i\[([0-9]+)\]$', 1) AS INTEGER)
            WHERE regexp_full_match(k.parameter, 'N_i\[[0-9]+\]')), pop AS (SELECT area_label AS area,
       CASE WHEN regexp_full_match(trim(human_population_2011), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_extract(trim(human_population_2011), '^[+-]?[0-9]+', 0) AS BIGINT) END AS human_pop
       FROM area_population), areas AS (SELECT DISTINCT run_id, label AS area FROM lv WHERE dimension = 'area'),
p2 AS (SELECT area, CASE WHEN human_pop <> 0 THEN human_pop END AS human_pop FROM pop),
r AS (SELECT nd.run_id, nd.area, nd.value / p2.human_pop AS ratio FROM nd JOIN p2 USING (area) WHERE p2.human_pop IS NOT NULL),
s AS (SELECT run_id, area, avg(ratio) AS posterior_mean, quantile_cont(ratio, 0.025) AS lower95, quantile_cont(ratio, 0.975) AS upper95 FROM r GROUP BY ALL)
SELECT areas.run_id, areas.area, s.posterior_mean, s.lower95, s.upper95, p2.human_pop
FROM areas LEFT JOIN s USING (run_id, area) LEFT JOIN p2 USING (area)
