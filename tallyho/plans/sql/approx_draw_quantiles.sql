WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0)
SELECT run_id, parameter, count(*) AS n, quantile_cont(value, 0.025) AS q025, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.975) AS q975 FROM kept GROUP BY ALL
