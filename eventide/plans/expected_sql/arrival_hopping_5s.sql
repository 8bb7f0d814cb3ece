WITH r AS (SELECT id, vc, epoch_us(arrival_ts) AS a FROM sensor_readings),
x AS (SELECT id, vc, a - a % 2000000 - 2000000 * i AS s, a FROM r, range(3) q(i))
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum FROM x WHERE a < s + 5000000 GROUP BY id, s
