WITH r AS (SELECT id, epoch_us(arrival_ts) AS a FROM sensor_readings)
SELECT id, make_timestamp(a - a % 2000000 - 2000000 * i) AS window_start, count(*) AS readings
FROM r, range(3) q(i) GROUP BY id, a - a % 2000000 - 2000000 * i
