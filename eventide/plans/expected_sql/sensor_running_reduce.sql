SELECT seq, id, ts, max(vc) OVER (PARTITION BY id ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_vc
FROM sensor_readings WHERE vc IS NOT NULL
