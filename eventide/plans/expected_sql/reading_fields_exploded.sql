SELECT seq, 1 AS field_no, id AS value FROM sensor_readings WHERE vc > 30
UNION ALL SELECT seq, 2, CAST(ts AS VARCHAR) FROM sensor_readings WHERE vc > 30
UNION ALL SELECT seq, 3, CAST(vc AS VARCHAR) FROM sensor_readings WHERE vc > 30
