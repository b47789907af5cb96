WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0), lv AS (SELECT DISTINCT run_id, dimension, idx, label FROM model_levels), nd AS (SELECT k.run_id, k.chain, k.iteration, l.label AS area, k.value FROM kept k
            JOIN lv l ON l.run_id = k.run_id AND l.dimension = 'area'
             AND l.idx = CAST(regexp_extract(k.parameter, '^N_i\[([0-9]+)\]$', 1) AS INTEGER)
            WHERE regexp_full_match(k.parameter, 'N_i\[[0-9]+\]')), r AS (SELECT run_id, area, value, row_number() OVER (PARTITION BY run_id, area ORDER BY value) AS pos,
                  count(*) OVER (PARTITION BY run_id, area) AS n FROM nd),
g AS (SELECT *, greatest(1, least(n - 1, CAST(round_even(CAST(0.95 AS DOUBLE) * n, 0) AS BIGINT))) AS gap FROM r),
pairs AS (SELECT a.run_id, a.area, a.pos, a.value AS lo, b.value AS hi,
                 row_number() OVER (PARTITION BY a.run_id, a.area ORDER BY b.value - a.value, a.pos) AS best
          FROM g a JOIN r b ON a.run_id = b.run_id AND a.area = b.area AND b.pos = a.pos + a.gap),
hpd AS (SELECT run_id, area, lo AS lower, hi AS upper FROM pairs WHERE best = 1) SELECT * FROM hpd
