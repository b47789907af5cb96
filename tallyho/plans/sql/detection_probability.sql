WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0), lv AS (SELECT DISTINCT run_id, dimension, idx, label FROM model_levels), pop AS (SELECT area_label AS area,
       CASE WHEN regexp_full_match(trim(human_population_2011), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_extract(trim(human_population_2011), '^[+-]?[0-9]+', 0) AS BIGINT) END AS human_pop
       FROM area_population), zs AS (SELECT avg(human_pop) AS mu, stddev_samp(human_pop) AS sd FROM pop),
z AS (SELECT area, (human_pop - mu) / sd AS z FROM pop CROSS JOIN zs), pv AS (SELECT k.run_id, k.chain, k.iteration, l.label AS provider,
              max(k.value) FILTER (WHERE starts_with(k.parameter, 'alpha[')) AS alpha,
              max(k.value) FILTER (WHERE starts_with(k.parameter, 'beta[')) AS beta
       FROM kept k JOIN lv l ON l.run_id = k.run_id AND l.dimension = 'provider'
        AND l.idx = CAST(regexp_extract(k.parameter, '^(alpha|beta)\[([0-9]+)\]$', 2) AS INTEGER)
       WHERE regexp_full_match(k.parameter, '(alpha|beta)\[[0-9]+\]') GROUP BY ALL), areas AS (SELECT DISTINCT run_id, label AS area FROM lv WHERE dimension = 'area')
SELECT pv.run_id, pv.chain, pv.iteration, areas.area, pv.provider, 1.0 / (1.0 + exp(-(pv.alpha + pv.beta * z.z))) AS p
FROM pv JOIN areas USING (run_id) LEFT JOIN z USING (area)
