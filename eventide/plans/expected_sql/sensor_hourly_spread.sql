WITH r AS (
  SELECT id, to_timestamp(ts - ts % 3600) AS window_start, vc FROM sensor_readings WHERE vc IS NOT NULL
), middle AS (SELECT id, window_start, median(vc) AS median_vc FROM r GROUP BY ALL)
SELECT id, window_start, median_vc, median(abs(vc - median_vc)) AS spread
FROM r JOIN middle USING (id, window_start) GROUP BY ALL
