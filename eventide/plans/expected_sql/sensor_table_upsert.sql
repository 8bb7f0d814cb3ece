SELECT id, max_by({'ts': ts, 'vc': vc}, seq).ts AS ts, max_by({'ts': ts, 'vc': vc}, seq).vc AS vc FROM sensor_readings GROUP BY id
