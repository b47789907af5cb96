SELECT postcode_area AS area, count(DISTINCT chip) AS chips_estimate FROM pet_records WHERE postcode_area IS NOT NULL GROUP BY ALL
