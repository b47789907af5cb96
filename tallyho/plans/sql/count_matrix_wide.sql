SELECT postcode_area AS area, CAST(count(*) FILTER (WHERE provider = 'S01') AS BIGINT) AS S01, CAST(count(*) FILTER (WHERE provider = 'S02') AS BIGINT) AS S02, CAST(count(*) FILTER (WHERE provider = 'S03') AS BIGINT) AS S03, CAST(count(*) FILTER (WHERE provider = 'S04') AS BIGINT) AS S04, CAST(count(*) FILTER (WHERE provider = 'S05') AS BIGINT) AS S05, CAST(count(*) FILTER (WHERE provider = 'S06') AS BIGINT) AS S06, CAST(count(*) FILTER (WHERE provider = 'S07') AS BIGINT) AS S07, CAST(count(*) FILTER (WHERE provider = 'S08') AS BIGINT) AS S08, CAST(count(*) FILTER (WHERE provider = 'S09') AS BIGINT) AS S09, CAST(count(*) FILTER (WHERE provider = 'S10') AS BIGINT) AS S10, CAST(count(*) FILTER (WHERE provider = 'S11') AS BIGINT) AS S11
FROM dog_register WHERE postcode_area IS NOT NULL GROUP BY postcode_area
