WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0), lv AS (SELECT DISTINCT run_id, dimension, idx, label FROM model_levels), nd AS (SELECT k.run_id, k.chain, k.iteration, l.label AS area, k.value FROM kept k
            JOIN lv l ON l.run_id = k.run_id AND l.dimension = 'area'
             AND l.idx = CAST(regexp_extract(k.parameter, '^N_i\[([0-9]+)\]$', 1) AS INTEGER)
            WHERE regexp_full_match(k.parameter, 'N_i\[[0-9]+\]')), pop AS (SELECT area_label AS area,
       CASE WHEN regexp_full_match(trim(human_population_2011), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_extract(trim(human_population_2011), '^[+-]?[0-9]+', 0) AS BIGINT) END AS human_pop
       FROM area_population), zs AS (SELECT avg(human_pop) AS mu, stddev_samp(human_pop) AS sd FROM pop),
z AS (SELECT area, (human_pop - mu) / sd AS z FROM pop CROSS JOIN zs), pv AS (SELECT k.run_id, k.chain, k.iteration, l.label AS provider,
              max(k.value) FILTER (WHERE starts_with(k.parameter, 'alpha[')) AS alpha,
              max(k.value) FILTER (WHERE starts_with(k.parameter, 'beta[')) AS beta
       FROM kept k JOIN lv l ON l.run_id = k.run_id AND l.dimension = 'provider'
        AND l.idx = CAST(regexp_extract(k.parameter, '^(alpha|beta)\[([0-9]+)\]$', 2) AS INTEGER)
       WHERE regexp_full_match(k.parameter, '(alpha|beta)\[[0-9]+\]') GROUP BY ALL), cnt AS (SELECT postcode_area AS area, provider, count(*) AS n FROM dog_register
        WHERE postcode_area IS NOT NULL AND provider IS NOT NULL GROUP BY ALL),
cells AS (SELECT a.run_id, a.label AS area, p.label AS provider, coalesce(cnt.n, 0) AS n
          FROM lv a JOIN lv p ON a.run_id = p.run_id AND a.dimension = 'area' AND p.dimension = 'provider'
          LEFT JOIN cnt ON cnt.area = a.label AND cnt.provider = p.label),
t AS (SELECT nd.run_id, nd.chain, nd.iteration, nd.value AS big_n, c.n, pv.alpha + pv.beta * z.z AS eta
      FROM cells c JOIN z ON z.area = c.area AND z.z IS NOT NULL
      JOIN nd ON nd.run_id = c.run_id AND nd.area = c.area
      JOIN pv ON pv.run_id = nd.run_id AND pv.chain = nd.chain AND pv.iteration = nd.iteration AND pv.provider = c.provider),
l AS (SELECT run_id, chain, iteration,
             CASE WHEN n > big_n THEN CAST('-inf' AS DOUBLE)
                  ELSE lgamma(big_n + 1) - lgamma(n + 1) - lgamma(big_n - n + 1)
                       + CASE WHEN n = 0 THEN 0 ELSE n * ln(1.0 / (1.0 + exp(-eta))) END
                       + CASE WHEN big_n - n = 0 THEN 0 ELSE (big_n - n) * ln(1.0 - 1.0 / (1.0 + exp(-eta))) END END AS ll
      FROM t)
SELECT run_id, chain, iteration, sum(ll) AS loglik, -2 * sum(ll) AS deviance, count(*) AS cells FROM l GROUP BY ALL
