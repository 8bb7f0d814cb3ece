SELECT seq, id, length(id)::INTEGER AS id_length FROM sensor_readings
