SELECT count(*) AS rows, CAST(26 AS INTEGER) AS columns FROM pet_records
