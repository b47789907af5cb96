WITH v AS (
  SELECT 'provider' AS column_name, provider AS level FROM dog_register WHERE provider IS NOT NULL
  UNION ALL SELECT 'breed' AS column_name, breed AS level FROM dog_register WHERE breed IS NOT NULL
  UNION ALL SELECT 'crossbreed' AS column_name, crossbreed AS level FROM dog_register WHERE crossbreed IS NOT NULL
  UNION ALL SELECT 'sex' AS column_name, sex AS level FROM dog_register WHERE sex IS NOT NULL
  UNION ALL SELECT 'postcode_area' AS column_name, postcode_area AS level FROM dog_register WHERE postcode_area IS NOT NULL
  UNION ALL SELECT 'status' AS column_name, status AS level FROM dog_register WHERE status IS NOT NULL
  UNION ALL SELECT 'microchip' AS column_name, microchip AS level FROM dog_register WHERE microchip IS NOT NULL
), g AS (SELECT column_name, level, count(*) AS records FROM v GROUP BY ALL)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) AS INTEGER) AS code, records
FROM g
