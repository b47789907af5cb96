WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0), lv AS (SELECT DISTINCT run_id, dimension, idx, label FROM model_levels),
a AS (SELECT k.run_id, l.label AS provider, 1.0 / (1.0 + exp(-k.value)) AS p0 FROM kept k
      JOIN lv l ON l.run_id = k.run_id AND l.dimension = 'provider'
       AND l.idx = CAST(regexp_extract(k.parameter, '^alpha\[([0-9]+)\]$', 1) AS INTEGER)
      WHERE regexp_full_match(k.parameter, 'alpha\[[0-9]+\]'))
SELECT run_id, provider, avg(p0) AS mean, quantile_cont(p0, 0.025) AS q025, quantile_cont(p0, 0.975) AS q975 FROM a GROUP BY ALL
