SELECT name, birth_month, breed, sex, chip, count(*) AS records,
       list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))) AS statuses,
       bool_or(status IS NULL) AS null_status
FROM pet_records WHERE chip IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT status) + max(CAST(status IS NULL AS INTEGER)) >= 2
