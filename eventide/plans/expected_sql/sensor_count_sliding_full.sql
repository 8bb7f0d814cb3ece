WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings),
f AS (SELECT id, n, sum(vc) OVER (PARTITION BY id ORDER BY n ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS vc_sum FROM r)
SELECT id, n, vc_sum::BIGINT AS vc_sum FROM f WHERE n >= 5 AND (n - 5) % 2 = 0
