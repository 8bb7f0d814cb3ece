SELECT id, CAST(rk AS INTEGER) AS rank, vc FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rk
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE rk <= 2
