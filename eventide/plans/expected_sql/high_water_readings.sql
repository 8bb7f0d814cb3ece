SELECT id, ts, vc, timezone('UTC', arrival_ts) AS arrival_ts, seq FROM sensor_readings WHERE vc > 30
