SELECT name, birth_month, breed, sex, count(*) AS records, count(DISTINCT postcode) AS postcodes,
       CAST(sum(CAST((CAST(provider IS NULL AS INTEGER) + CAST(received_at IS NULL AS INTEGER) + CAST(registered_on IS NULL AS INTEGER) + CAST(name_raw IS NULL AS INTEGER) + CAST(name IS NULL AS INTEGER) + CAST(birth_month IS NULL AS INTEGER) + CAST(date_of_birth IS NULL AS INTEGER) + CAST(breed IS NULL AS INTEGER) + CAST(crossbreed IS NULL AS INTEGER) + CAST(sex IS NULL AS INTEGER) + CAST(neutered IS NULL AS INTEGER) + CAST(colour IS NULL AS INTEGER) + CAST(chip IS NULL AS INTEGER) + CAST(chip2 IS NULL AS INTEGER) + CAST(postcode IS NULL AS INTEGER) + CAST(postcode_area IS NULL AS INTEGER) + CAST(status IS NULL AS INTEGER) + CAST(termination_date IS NULL AS INTEGER) + CAST(weight_kg IS NULL AS INTEGER) + CAST(vet_practice IS NULL AS INTEGER) + CAST(insurer_ref IS NULL AS INTEGER) + CAST(owner_ref IS NULL AS INTEGER) + CAST(phone_prefix IS NULL AS INTEGER) + CAST(email_domain IS NULL AS INTEGER) + CAST(notes IS NULL AS INTEGER)) > 14 AS INTEGER)) AS BIGINT) AS sparse_records
FROM pet_records WHERE chip IS NULL GROUP BY ALL HAVING count(DISTINCT postcode) >= 2
