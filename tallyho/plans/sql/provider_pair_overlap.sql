WITH held AS (
  SELECT DISTINCT provider, chip FROM (
    SELECT provider, chip FROM pet_records UNION ALL SELECT provider, chip2 FROM pet_records) WHERE chip IS NOT NULL),
p AS (SELECT DISTINCT provider FROM pet_records),
pairs AS (SELECT a.provider AS provider_a, b.provider AS provider_b FROM p a JOIN p b ON a.provider < b.provider),
shared AS (SELECT a.provider AS provider_a, b.provider AS provider_b, count(*) AS n
           FROM held a JOIN held b ON a.chip = b.chip AND a.provider < b.provider GROUP BY ALL)
SELECT pairs.provider_a, pairs.provider_b, CAST(coalesce(shared.n, 0) AS BIGINT) AS shared_chips
FROM pairs LEFT JOIN shared USING (provider_a, provider_b)
