SELECT seq, id, count(*) OVER w AS readings, sum(vc) OVER w::BIGINT AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
