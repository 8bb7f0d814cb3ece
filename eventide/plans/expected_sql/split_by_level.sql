SELECT CASE WHEN vc > 30 THEN 'main' ELSE 'side' END AS output, id,
       CASE WHEN vc > 30 THEN ts END AS ts, vc, seq
FROM sensor_readings
