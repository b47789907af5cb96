WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0), tot AS (SELECT run_id, chain, iteration, sum(value) AS total, count(*) AS areas FROM kept WHERE regexp_full_match(parameter, 'N_i\[[0-9]+\]') GROUP BY ALL), t2 AS (SELECT run_id, total AS value FROM tot), r AS (SELECT run_id, value, row_number() OVER (PARTITION BY run_id ORDER BY value) AS pos,
                  count(*) OVER (PARTITION BY run_id) AS n FROM t2),
g AS (SELECT *, greatest(1, least(n - 1, CAST(round_even(CAST(0.95 AS DOUBLE) * n, 0) AS BIGINT))) AS gap FROM r),
pairs AS (SELECT a.run_id, a.pos, a.value AS lo, b.value AS hi,
                 row_number() OVER (PARTITION BY a.run_id ORDER BY b.value - a.value, a.pos) AS best
          FROM g a JOIN r b ON a.run_id = b.run_id AND b.pos = a.pos + a.gap),
hpd AS (SELECT run_id, lo AS hpd_lower, hi AS hpd_upper FROM pairs WHERE best = 1),
s AS (SELECT run_id, count(*) AS draws, avg(total) AS mean, quantile_cont(total, 0.5) AS median,
             quantile_cont(total, 0.17) AS q17, quantile_cont(total, 0.83) AS q83,
             quantile_cont(total, 0.025) AS q025, quantile_cont(total, 0.975) AS q975 FROM tot GROUP BY ALL)
SELECT s.*, hpd.hpd_lower, hpd.hpd_upper FROM s LEFT JOIN hpd USING (run_id)
