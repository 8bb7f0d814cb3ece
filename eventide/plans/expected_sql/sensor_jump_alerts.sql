WITH r AS (SELECT id, seq, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, seq, prev_vc, vc FROM r WHERE abs(vc - prev_vc) > 10
