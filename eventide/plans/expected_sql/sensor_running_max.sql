WITH r AS (SELECT * FROM sensor_readings WHERE vc IS NOT NULL),
m AS (SELECT seq, id, max({'vc': vc, 'seq': seq, 'ts': ts}) OVER (PARTITION BY id ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM r)
SELECT seq, id, b.seq AS max_seq, b.ts AS max_ts, b.vc AS max_vc FROM m
