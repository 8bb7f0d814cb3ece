SELECT id AS field, CAST(arg_max(vc, seq) AS VARCHAR) AS value FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id
