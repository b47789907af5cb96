WITH c AS (
  SELECT 'record_id' AS column_name, count(record_id) AS present FROM pet_records
  UNION ALL SELECT 'provider' AS column_name, count(provider) AS present FROM pet_records
  UNION ALL SELECT 'received_at' AS column_name, count(received_at) AS present FROM pet_records
  UNION ALL SELECT 'registered_on' AS column_name, count(registered_on) AS present FROM pet_records
  UNION ALL SELECT 'name_raw' AS column_name, count(name_raw) AS present FROM pet_records
  UNION ALL SELECT 'name' AS column_name, count(name) AS present FROM pet_records
  UNION ALL SELECT 'birth_month' AS column_name, count(birth_month) AS present FROM pet_records
  UNION ALL SELECT 'date_of_birth' AS column_name, count(date_of_birth) AS present FROM pet_records
  UNION ALL SELECT 'breed' AS column_name, count(breed) AS present FROM pet_records
  UNION ALL SELECT 'crossbreed' AS column_name, count(crossbreed) AS present FROM pet_records
  UNION ALL SELECT 'sex' AS column_name, count(sex) AS present FROM pet_records
  UNION ALL SELECT 'neutered' AS column_name, count(neutered) AS present FROM pet_records
  UNION ALL SELECT 'colour' AS column_name, count(colour) AS present FROM pet_records
  UNION ALL SELECT 'chip' AS column_name, count(chip) AS present FROM pet_records
  UNION ALL SELECT 'chip2' AS column_name, count(chip2) AS present FROM pet_records
  UNION ALL SELECT 'postcode' AS column_name, count(postcode) AS present FROM pet_records
  UNION ALL SELECT 'postcode_area' AS column_name, count(postcode_area) AS present FROM pet_records
  UNION ALL SELECT 'status' AS column_name, count(status) AS present FROM pet_records
  UNION ALL SELECT 'termination_date' AS column_name, count(termination_date) AS present FROM pet_records
  UNION ALL SELECT 'weight_kg' AS column_name, count(weight_kg) AS present FROM pet_records
  UNION ALL SELECT 'vet_practice' AS column_name, count(vet_practice) AS present FROM pet_records
  UNION ALL SELECT 'insurer_ref' AS column_name, count(insurer_ref) AS present FROM pet_records
  UNION ALL SELECT 'owner_ref' AS column_name, count(owner_ref) AS present FROM pet_records
  UNION ALL SELECT 'phone_prefix' AS column_name, count(phone_prefix) AS present FROM pet_records
  UNION ALL SELECT 'email_domain' AS column_name, count(email_domain) AS present FROM pet_records
  UNION ALL SELECT 'notes' AS column_name, count(notes) AS present FROM pet_records
), t AS (SELECT count(*) AS n FROM pet_records)
SELECT column_name, present, CASE WHEN t.n > 0 THEN present / t.n END AS fraction FROM c CROSS JOIN t
