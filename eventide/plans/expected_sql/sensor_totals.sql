SELECT id, sum(vc)::BIGINT AS vc_sum, count(vc) AS vc_count, count(*) AS readings FROM sensor_readings GROUP BY id
