SELECT record_id, count(*) OVER (PARTITION BY name, birth_month, breed, sex, chip) AS key_rows,
       count(*) OVER (PARTITION BY name, birth_month, breed, sex, chip) > 1 AS repeated
FROM pet_records
