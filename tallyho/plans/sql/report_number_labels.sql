WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0), lv AS (SELECT DISTINCT run_id, dimension, idx, label FROM model_levels), nd AS (SELECT k.run_id, k.chain, k.iteration, l.label AS area, k.value FROM kept k
            JOIN lv l ON l.run_id = k.run_id AND l.dimension = 'area'
             AND l.idx = CAST(regexp_extract(k.parameter, '^N_i\[([0-9]+)\]$', 1) AS INTEGER)
            WHERE regexp_full_match(k.parameter, 'N_i\[[0-9]+\]')), pop AS (SELECT area_label AS area,
       CASE WHEN regexp_full_match(trim(human_population_2011), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_extract(trim(human_population_2011), '^[+-]?[0-9]+', 0) AS BIGINT) END AS human_pop
       FROM area_population), areas AS (SELECT DISTINCT run_id, label AS area FROM lv WHERE dimension = 'area'),
mean AS (SELECT run_id, area, avg(value) AS m FROM nd GROUP BY ALL)
SELECT areas.run_id, areas.area,
       CASE WHEN m IS NOT NULL THEN format('{:,}', CAST(round_even(m, 0) AS BIGINT)) END AS mean_label,
       CASE WHEN human_pop IS NOT NULL THEN format('{:,}', human_pop) END AS pop_label
FROM areas LEFT JOIN mean USING (run_id, area) LEFT JOIN pop USING (area)
