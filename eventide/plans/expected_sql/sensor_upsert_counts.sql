SELECT id AS doc_id, id, count(*) AS readings, sum(vc)::BIGINT AS vc_sum FROM sensor_readings GROUP BY id
