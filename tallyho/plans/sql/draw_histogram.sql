WITH kept AS (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0), tot AS (SELECT run_id, chain, iteration, sum(value) AS total, count(*) AS areas FROM kept WHERE regexp_full_match(parameter, 'N_i\[[0-9]+\]') GROUP BY ALL),
b AS (SELECT run_id, min(total) AS lo, max(total) AS hi FROM tot GROUP BY ALL),
bins AS (SELECT run_id, lo, hi, unnest(range(1, 31)) AS bin FROM b),
x AS (SELECT t.run_id, CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((t.total - b.lo) / ((b.hi - b.lo) / 30.0)) AS BIGINT) + 1, 30) END AS bin
      FROM tot t JOIN b USING (run_id)),
c AS (SELECT run_id, bin, count(*) AS n FROM x GROUP BY ALL)
SELECT bins.run_id, CAST(bins.bin AS INTEGER) AS bin, lo + (bins.bin - 1) * (hi - lo) / 30.0 AS lower, lo + bins.bin * (hi - lo) / 30.0 AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS draws
FROM bins LEFT JOIN c ON c.run_id = bins.run_id AND c.bin = bins.bin
