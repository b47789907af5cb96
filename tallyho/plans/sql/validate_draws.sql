WITH rows AS (SELECT run_id, count(*) AS n FROM posterior_draws GROUP BY ALL),
uniq AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT * FROM posterior_draws) GROUP BY ALL),
keys AS (SELECT run_id, chain, iteration, parameter, count(DISTINCT value) AS v FROM posterior_draws GROUP BY ALL),
ks AS (SELECT run_id, count(*) AS nkeys, count(*) FILTER (WHERE v > 1) AS conflicting_keys FROM keys GROUP BY ALL),
its AS (SELECT run_id, chain, count(DISTINCT iteration) AS its FROM posterior_draws GROUP BY ALL),
ch AS (SELECT run_id, count(*) AS chains, min(its) AS min_iterations, max(its) AS max_iterations, sum(its) AS total_its FROM its GROUP BY ALL),
pa AS (SELECT run_id, count(DISTINCT parameter) AS parameters FROM posterior_draws GROUP BY ALL)
SELECT run_id, chains, parameters, min_iterations, max_iterations, rows.n - uniq.n AS repeated_rows, conflicting_keys,
       CAST(total_its * parameters - nkeys AS BIGINT) AS missing_cells
FROM rows JOIN uniq USING (run_id) JOIN ks USING (run_id) JOIN ch USING (run_id) JOIN pa USING (run_id)
