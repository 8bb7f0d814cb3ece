SELECT id, CAST(trunc(sum(vc)::DOUBLE / count(vc)) AS INTEGER) AS avg_vc FROM sensor_readings WHERE vc >= 40 GROUP BY id
