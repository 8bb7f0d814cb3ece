SELECT id, ts + 5 AS fire_time, count(*) AS readings FROM sensor_readings GROUP BY id, ts + 5
