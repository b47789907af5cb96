WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0), lv AS (SELECT DISTINCT run_id, dimension, idx, label FROM model_levels), nd AS (SELECT k.run_id, k.chain, k.iteration, l.label AS area, k.value FROM kept k
            JOIN lv l ON l.run_id = k.run_id AND l.dimension = 'area'
             AND l.idx = CAST(regexp_extract(k.parameter, '^N_i\[([0-9]+)\]$', 1) AS INTEGER)
            WHERE regexp_full_match(k.parameter, 'N_i\[[0-9]+\]')) SELECT * FROM nd
