WITH a AS (SELECT * FROM pet_records WHERE chip2 IS NOT NULL)
SELECT record_id, 'self' AS kind FROM a WHERE chip = chip2
UNION ALL
SELECT x.record_id, 'swapped' FROM a x WHERE EXISTS (
  SELECT 1 FROM pet_records y WHERE x.name IS NOT DISTINCT FROM y.name AND x.birth_month IS NOT DISTINCT FROM y.birth_month AND x.breed IS NOT DISTINCT FROM y.breed AND x.sex IS NOT DISTINCT FROM y.sex AND y.record_id <> x.record_id AND y.chip = x.chip2 AND y.chip2 = x.chip)
UNION ALL
SELECT x.record_id, 'colliding' FROM a x WHERE EXISTS (
  SELECT 1 FROM a y WHERE x.name IS NOT DISTINCT FROM y.name AND x.birth_month IS NOT DISTINCT FROM y.birth_month AND x.breed IS NOT DISTINCT FROM y.breed AND x.sex IS NOT DISTINCT FROM y.sex AND y.record_id <> x.record_id AND y.chip2 = x.chip2 AND y.chip IS DISTINCT FROM x.chip)
