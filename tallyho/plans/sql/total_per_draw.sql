WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0), tot AS (SELECT run_id, chain, iteration, sum(value) AS total, count(*) AS areas FROM kept WHERE regexp_full_match(parameter, 'N_i\[[0-9]+\]') GROUP BY ALL) SELECT * FROM tot
