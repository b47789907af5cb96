WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0),
t AS (SELECT *, regexp_extract(parameter, '^([^\[]*)', 1) AS base,
             CAST(nullif(regexp_extract(parameter, '\[([0-9]+)\]$', 1), '') AS INTEGER) AS idx FROM kept),
sd AS (SELECT run_id, chain, iteration,
              max(value) FILTER (WHERE parameter = 'sd.olre') AS so, max(value) FILTER (WHERE parameter = 'sd_p_intercept') AS si,
              max(value) FILTER (WHERE parameter = 'sd_p_slope') AS ss FROM kept GROUP BY ALL),
ar AS (SELECT run_id, chain, iteration, idx, max(value) FILTER (WHERE base = 'N_i') AS big_n,
              max(value) FILTER (WHERE base = 'lambda') AS lam, max(value) FILTER (WHERE base = 'alpha.mu') AS mu
       FROM t WHERE base IN ('N_i', 'lambda', 'alpha.mu') AND idx IS NOT NULL GROUP BY ALL),
pr AS (SELECT run_id, chain, iteration, idx, max(value) FILTER (WHERE base = 'alpha') AS a, max(value) FILTER (WHERE base = 'beta') AS b
       FROM t WHERE base IN ('alpha', 'beta') AND idx IS NOT NULL GROUP BY ALL),
area_t AS (SELECT ar.run_id, ar.chain, ar.iteration,
              CASE WHEN count(*) = count(big_n * ln(lam) - lam - lgamma(big_n + 1) - 0.5 * ln(2 * pi()) - ln(sd.so) - mu * mu / (2 * sd.so * sd.so))
                   THEN sum(big_n * ln(lam) - lam - lgamma(big_n + 1) - 0.5 * ln(2 * pi()) - ln(sd.so) - mu * mu / (2 * sd.so * sd.so)) END AS v
       FROM ar LEFT JOIN sd USING (run_id, chain, iteration) GROUP BY ALL),
pt AS (SELECT pr.run_id, pr.chain, pr.iteration,
              CASE WHEN count(*) = count(a + b + si + ss)
                   THEN sum(- ln(2 * pi()) - ln(sd.si) - a * a / (2 * sd.si * sd.si) - ln(sd.ss) - b * b / (2 * sd.ss * sd.ss)) END AS v
       FROM pr LEFT JOIN sd USING (run_id, chain, iteration) GROUP BY ALL),
st AS (SELECT run_id, chain, iteration,
              (CASE WHEN so > 0 AND so < 2 THEN ln(0.5) ELSE CAST('-inf' AS DOUBLE) END)
            + (CASE WHEN si > 0 AND si < 2 THEN ln(0.5) ELSE CAST('-inf' AS DOUBLE) END)
            + (CASE WHEN ss > 0 AND ss < 2 THEN ln(0.5) ELSE CAST('-inf' AS DOUBLE) END) AS v FROM sd),
d AS (SELECT DISTINCT run_id, chain, iteration FROM kept)
SELECT d.run_id, d.chain, d.iteration, area_t.v + pt.v + st.v AS logprior
FROM d LEFT JOIN area_t USING (run_id, chain, iteration) LEFT JOIN pt USING (run_id, chain, iteration) LEFT JOIN st USING (run_id, chain, iteration)
