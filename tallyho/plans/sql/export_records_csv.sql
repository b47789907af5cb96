SELECT * FROM pet_records
