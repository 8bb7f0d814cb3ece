SELECT DISTINCT id, arg_min(ts, seq) OVER w AS ts, vc, min(seq) OVER w AS seq FROM sensor_readings
WINDOW w AS (PARTITION BY id, vc)
