WITH w AS (
  SELECT make_timestamp(CAST(floor(epoch_us(registered_on) / 604800000000) AS BIGINT) * 604800000000) AS window_start,
         postcode_area AS area, received_at
  FROM pet_records WHERE registered_on IS NOT NULL)
SELECT window_start, area, count(*) AS records,
       CAST(sum(CAST(epoch_us(received_at) > epoch_us(window_start) + 21 * 86400000000 AS INTEGER)) AS BIGINT) AS late
FROM w GROUP BY ALL
