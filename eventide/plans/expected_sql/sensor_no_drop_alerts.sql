-- Restartable 10 s timer per sensor, replayed with a recursive walk in seq order.
WITH RECURSIVE r AS (
  SELECT id, seq, vc, epoch_us(arrival_ts) AS a,
         lag(vc) OVER (PARTITION BY id ORDER BY seq) AS lv,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS n
  FROM sensor_readings WHERE vc IS NOT NULL),
walk(id, n, d, dseq, alert, aseq) AS (
  SELECT id, n, a + 10000000, seq, NULL::BIGINT, NULL::BIGINT FROM r WHERE n = 1
  UNION ALL
  SELECT r.id, r.n,
         CASE WHEN w.d IS NOT NULL AND w.d >= r.a AND r.vc >= r.lv THEN w.d
              WHEN r.vc >= r.lv THEN r.a + 10000000 ELSE NULL END,
         CASE WHEN w.d IS NOT NULL AND w.d >= r.a AND r.vc >= r.lv THEN w.dseq
              WHEN r.vc >= r.lv THEN r.seq ELSE NULL END,
         CASE WHEN w.d IS NOT NULL AND w.d < r.a THEN w.d END,
         CASE WHEN w.d IS NOT NULL AND w.d < r.a THEN w.dseq END
  FROM walk w JOIN r ON r.id = w.id AND r.n = w.n + 1),
last AS (SELECT id, max(n) AS n FROM r GROUP BY id)
SELECT id, make_timestamp(alert) AS alert_time, aseq AS start_seq FROM walk WHERE alert IS NOT NULL
UNION ALL
SELECT w.id, make_timestamp(w.d), w.dseq FROM walk w JOIN last USING (id, n) WHERE w.d IS NOT NULL
