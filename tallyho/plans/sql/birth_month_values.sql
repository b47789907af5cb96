SELECT birth_month, count(*) AS records,
       coalesce(regexp_full_match(birth_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS valid
FROM pet_records GROUP BY birth_month
