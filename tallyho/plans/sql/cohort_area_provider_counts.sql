WITH a AS (SELECT DISTINCT postcode_area AS area FROM dog_register WHERE postcode_area IS NOT NULL),
     p AS (SELECT DISTINCT provider FROM dog_register WHERE provider IS NOT NULL),
     c AS (SELECT postcode_area AS area, provider, count(*) AS n FROM dog_register
           WHERE postcode_area IS NOT NULL AND provider IS NOT NULL
             AND age_yrs IS NOT NULL AND age_yrs <= 18.3 AND status = 'Alive' GROUP BY ALL)
SELECT a.area, p.provider, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM a CROSS JOIN p LEFT JOIN c ON c.area = a.area AND c.provider = p.provider
