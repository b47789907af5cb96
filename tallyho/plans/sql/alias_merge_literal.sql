WITH t AS (
  SELECT *, (CAST(provider IS NULL AS INTEGER) + CAST(received_at IS NULL AS INTEGER) + CAST(registered_on IS NULL AS INTEGER) + CAST(name_raw IS NULL AS INTEGER) + CAST(name IS NULL AS INTEGER) + CAST(birth_month IS NULL AS INTEGER) + CAST(date_of_birth IS NULL AS INTEGER) + CAST(breed IS NULL AS INTEGER) + CAST(crossbreed IS NULL AS INTEGER) + CAST(sex IS NULL AS INTEGER) + CAST(neutered IS NULL AS INTEGER) + CAST(colour IS NULL AS INTEGER) + CAST(chip IS NULL AS INTEGER) + CAST(chip2 IS NULL AS INTEGER) + CAST(postcode IS NULL AS INTEGER) + CAST(postcode_area IS NULL AS INTEGER) + CAST(status IS NULL AS INTEGER) + CAST(termination_date IS NULL AS INTEGER) + CAST(weight_kg IS NULL AS INTEGER) + CAST(vet_practice IS NULL AS INTEGER) + CAST(insurer_ref IS NULL AS INTEGER) + CAST(owner_ref IS NULL AS INTEGER) + CAST(phone_prefix IS NULL AS INTEGER) + CAST(email_domain IS NULL AS INTEGER) + CAST(notes IS NULL AS INTEGER)) > 14 AS sparse,
         row_number() OVER (PARTITION BY name, birth_month, breed, sex, chip ORDER BY (CAST(provider IS NULL AS INTEGER) + CAST(received_at IS NULL AS INTEGER) + CAST(registered_on IS NULL AS INTEGER) + CAST(name_raw IS NULL AS INTEGER) + CAST(name IS NULL AS INTEGER) + CAST(birth_month IS NULL AS INTEGER) + CAST(date_of_birth IS NULL AS INTEGER) + CAST(breed IS NULL AS INTEGER) + CAST(crossbreed IS NULL AS INTEGER) + CAST(sex IS NULL AS INTEGER) + CAST(neutered IS NULL AS INTEGER) + CAST(colour IS NULL AS INTEGER) + CAST(chip IS NULL AS INTEGER) + CAST(chip2 IS NULL AS INTEGER) + CAST(postcode IS NULL AS INTEGER) + CAST(postcode_area IS NULL AS INTEGER) + CAST(status IS NULL AS INTEGER) + CAST(termination_date IS NULL AS INTEGER) + CAST(weight_kg IS NULL AS INTEGER) + CAST(vet_practice IS NULL AS INTEGER) + CAST(insurer_ref IS NULL AS INTEGER) + CAST(owner_ref IS NULL AS INTEGER) + CAST(phone_prefix IS NULL AS INTEGER) + CAST(email_domain IS NULL AS INTEGER) + CAST(notes IS NULL AS INTEGER)) > 14, record_id) AS rn,
         count(DISTINCT status) OVER (PARTITION BY name, birth_month, breed, sex, chip)
           + max(CAST(status IS NULL AS INTEGER)) OVER (PARTITION BY name, birth_month, breed, sex, chip) AS statuses
  FROM pet_records),
s AS (SELECT * REPLACE (CASE WHEN statuses >= 2 THEN 'Dead' ELSE status END AS status) FROM t WHERE rn = 1),
a AS (SELECT * FROM s WHERE chip2 IS NOT NULL),
k AS (SELECT (SELECT count(*) FROM a) - (SELECT count(*) FROM (SELECT DISTINCT name, birth_month, breed, sex, chip2 FROM a)) AS trim),
kept AS (SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM a WHERE s.name IS NOT DISTINCT FROM a.name AND s.birth_month IS NOT DISTINCT FROM a.birth_month AND s.breed IS NOT DISTINCT FROM a.breed AND s.sex IS NOT DISTINCT FROM a.sex AND s.chip = a.chip2)),
ranked AS (SELECT *, row_number() OVER (ORDER BY sparse DESC, record_id DESC) AS from_end FROM kept)
SELECT record_id, provider, received_at, registered_on, name_raw, name, birth_month, date_of_birth, breed, crossbreed, sex, neutered, colour, chip, chip2, postcode, postcode_area, status, termination_date, weight_kg, vet_practice, insurer_ref, owner_ref, phone_prefix, email_domain, notes FROM ranked, k WHERE from_end > greatest(k.trim, 0)
