SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 6) * 1000000) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum
FROM (SELECT id, vc, ts - ts % 2 - 2 * i AS s FROM sensor_readings, range(3) r(i)) GROUP BY id, s
