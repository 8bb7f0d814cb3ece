SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS count FROM sensor_readings
