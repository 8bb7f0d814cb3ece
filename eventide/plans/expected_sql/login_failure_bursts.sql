-- Replays the burst state machine per user in seq order.
WITH RECURSIVE r AS (
  SELECT user_id, seq, event_time AS t, event_type = 'fail' AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY seq) AS n FROM login_events),
walk(user_id, n, bseq, btime, dl, blast, cnt, eseq, etime, elast, ecnt) AS (
  SELECT user_id, n, CASE WHEN f THEN seq END, CASE WHEN f THEN t END, CASE WHEN f THEN t + 2 END,
         CASE WHEN f THEN t END, CASE WHEN f THEN 1 ELSE 0 END, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT
  FROM r WHERE n = 1
  UNION ALL
  SELECT r.user_id, r.n,
         CASE WHEN NOT r.f THEN NULL WHEN w.bseq IS NOT NULL AND r.t <= w.dl THEN w.bseq ELSE r.seq END,
         CASE WHEN NOT r.f THEN NULL WHEN w.bseq IS NOT NULL AND r.t <= w.dl THEN w.btime ELSE r.t END,
         CASE WHEN NOT r.f THEN NULL WHEN w.bseq IS NOT NULL AND r.t <= w.dl THEN w.dl ELSE r.t + 2 END,
         CASE WHEN NOT r.f THEN NULL ELSE r.t END,
         CASE WHEN NOT r.f THEN 0 WHEN w.bseq IS NOT NULL AND r.t <= w.dl THEN w.cnt + 1 ELSE 1 END,
         CASE WHEN w.bseq IS NOT NULL AND r.t > w.dl THEN w.bseq END,
         CASE WHEN w.bseq IS NOT NULL AND r.t > w.dl THEN w.btime END,
         CASE WHEN w.bseq IS NOT NULL AND r.t > w.dl THEN w.blast END,
         CASE WHEN w.bseq IS NOT NULL AND r.t > w.dl THEN w.cnt END
  FROM walk w JOIN r ON r.user_id = w.user_id AND r.n = w.n + 1),
last AS (SELECT user_id, max(n) AS n FROM r GROUP BY user_id)
SELECT user_id, eseq AS first_seq, etime AS first_time, elast AS last_time, ecnt::INTEGER AS failures FROM walk WHERE ecnt >= 2
UNION ALL
SELECT w.user_id, w.bseq, w.btime, w.blast, w.cnt::INTEGER FROM walk w JOIN last USING (user_id, n) WHERE w.bseq IS NOT NULL AND w.cnt >= 2
