SELECT seq, id, max(ts) OVER w AS max_ts, sum(vc) OVER w::BIGINT AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
