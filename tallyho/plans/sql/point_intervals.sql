WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0)
SELECT run_id, parameter, CAST(0.66 AS DOUBLE) AS width, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.17) AS lower, quantile_cont(value, 0.83) AS upper FROM kept GROUP BY ALL
UNION ALL
SELECT run_id, parameter, CAST(0.95 AS DOUBLE), quantile_cont(value, 0.5), quantile_cont(value, 0.025), quantile_cont(value, 0.975)
FROM kept GROUP BY ALL
