SELECT postcode_area AS area, count(*) AS raw_total, count(*) + 1 AS start_value
FROM dog_register WHERE postcode_area IS NOT NULL AND provider IS NOT NULL GROUP BY postcode_area
