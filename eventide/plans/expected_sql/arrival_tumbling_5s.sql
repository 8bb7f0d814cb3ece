WITH r AS (SELECT id, vc, epoch_us(arrival_ts) AS a FROM sensor_readings)
SELECT id, make_timestamp(a - a % 5000000) AS window_start, make_timestamp(a - a % 5000000 + 5000000) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum FROM r GROUP BY id, a - a % 5000000
