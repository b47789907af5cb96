WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0) SELECT run_id, chain, iteration, parameter, value FROM kept
