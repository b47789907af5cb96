SELECT * FROM pet_records ORDER BY record_id LIMIT 6
