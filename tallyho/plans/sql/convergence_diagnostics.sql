WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0), chain_m AS (SELECT run_id, parameter, chain, count(*) AS k, avg(value) AS mean, var_samp(value) AS var FROM kept GROUP BY ALL),
conv AS (SELECT run_id, parameter, count(*) AS m, min(k) AS kmin, max(k) AS k, avg(var) AS W, max(k) * var_samp(mean) AS B FROM chain_m GROUP BY ALL),
conv2 AS (SELECT *, (k - 1.0) / k * W + B / k AS V FROM conv)
SELECT run_id, parameter, CAST(m AS INTEGER) AS chains, k AS per_chain,
       CASE WHEN m >= 2 AND k >= 2 AND kmin = k AND W <> 0 AND B <> 0 THEN sqrt(V / W) END AS rhat,
       CASE WHEN m >= 2 AND k >= 2 AND kmin = k AND W <> 0 AND B <> 0 THEN m * k * least(V / B, 1.0) END AS n_eff
FROM conv2
