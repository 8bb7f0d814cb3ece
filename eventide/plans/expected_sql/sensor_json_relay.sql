SELECT seq, '{"id":' || to_json(id) || ',"ts":' || ts || ',"vc":' || coalesce(CAST(vc AS VARCHAR), 'null') || '}' AS value FROM sensor_readings
