WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings),
f AS (SELECT id, n, count(*) OVER w AS readings, sum(vc) OVER w AS vc_sum FROM r
      WINDOW w AS (PARTITION BY id ORDER BY n ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT id, n, readings, vc_sum::BIGINT AS vc_sum FROM f WHERE n % 2 = 0
