SELECT id, avg(vc)::DOUBLE AS avg_vc FROM sensor_readings GROUP BY id
