WITH d AS (SELECT DISTINCT * FROM posterior_draws), lv AS (SELECT DISTINCT run_id, dimension, idx, label FROM model_levels),
t AS (SELECT *, regexp_extract(parameter, '^([^\[]*)', 1) AS base,
             CAST(nullif(regexp_extract(parameter, '\[([0-9]+)\]$', 1), '') AS INTEGER) AS idx FROM d)
SELECT t.run_id, t.chain, t.iteration, t.parameter, t.base, l.label, t.value FROM t
LEFT JOIN lv l ON l.run_id = t.run_id AND l.idx = t.idx
 AND l.dimension = CASE WHEN t.base IN ('N_i', 'lambda', 'alpha.mu') THEN 'area' WHEN t.base IN ('alpha', 'beta') THEN 'provider' END
