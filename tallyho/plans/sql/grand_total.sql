SELECT count(*) AS total FROM dog_register WHERE postcode_area IS NOT NULL AND provider IS NOT NULL
