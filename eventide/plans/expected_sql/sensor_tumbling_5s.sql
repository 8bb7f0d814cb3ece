SELECT id, make_timestamp((ts - ts % 5) * 1000000) AS window_start, make_timestamp((ts - ts % 5 + 5) * 1000000) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum
FROM sensor_readings GROUP BY id, ts - ts % 5
