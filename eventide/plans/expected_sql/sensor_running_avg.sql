SELECT seq, id, avg(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_vc
FROM sensor_readings WHERE vc IS NOT NULL
