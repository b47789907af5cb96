SELECT record_id, 'birth_month' AS rule FROM pet_records
WHERE birth_month IS NULL OR NOT regexp_full_match(birth_month, '[0-9]{4}-(0[1-9]|1[0-2])')
UNION ALL
SELECT record_id, 'status' FROM pet_records WHERE status IS NOT NULL AND status NOT IN ('Alive', 'Dead')
