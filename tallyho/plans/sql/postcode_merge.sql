WITH r AS (SELECT *, (CAST(provider IS NULL AS INTEGER) + CAST(received_at IS NULL AS INTEGER) + CAST(registered_on IS NULL AS INTEGER) + CAST(name_raw IS NULL AS INTEGER) + CAST(name IS NULL AS INTEGER) + CAST(birth_month IS NULL AS INTEGER) + CAST(date_of_birth IS NULL AS INTEGER) + CAST(breed IS NULL AS INTEGER) + CAST(crossbreed IS NULL AS INTEGER) + CAST(sex IS NULL AS INTEGER) + CAST(neutered IS NULL AS INTEGER) + CAST(colour IS NULL AS INTEGER) + CAST(chip IS NULL AS INTEGER) + CAST(chip2 IS NULL AS INTEGER) + CAST(postcode IS NULL AS INTEGER) + CAST(postcode_area IS NULL AS INTEGER) + CAST(status IS NULL AS INTEGER) + CAST(termination_date IS NULL AS INTEGER) + CAST(weight_kg IS NULL AS INTEGER) + CAST(vet_practice IS NULL AS INTEGER) + CAST(insurer_ref IS NULL AS INTEGER) + CAST(owner_ref IS NULL AS INTEGER) + CAST(phone_prefix IS NULL AS INTEGER) + CAST(email_domain IS NULL AS INTEGER) + CAST(notes IS NULL AS INTEGER)) > 14 AS sparse FROM pet_records),
f AS (SELECT name, birth_month, breed, sex, postcode,
             arg_min(record_id, (sparse, record_id)) FILTER (WHERE chip IS NOT NULL) AS chipped,
             arg_min(record_id, (sparse, record_id)) FILTER (WHERE chip IS NULL AND chip2 IS NULL) AS chipless
      FROM r WHERE postcode IS NOT NULL GROUP BY ALL)
SELECT r.record_id, coalesce(f.chipped, f.chipless) AS target_id, f.chipped IS NOT NULL AS has_chip
FROM r JOIN f ON r.name IS NOT DISTINCT FROM f.name AND r.birth_month IS NOT DISTINCT FROM f.birth_month AND r.breed IS NOT DISTINCT FROM f.breed AND r.sex IS NOT DISTINCT FROM f.sex AND r.postcode = f.postcode
WHERE r.chip IS NULL AND r.chip2 IS NULL
