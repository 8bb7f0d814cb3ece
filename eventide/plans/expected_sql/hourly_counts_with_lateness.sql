WITH m AS (SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1800 AS wm FROM
      (SELECT seq, max(ts) AS ts FROM user_behavior GROUP BY seq)),
l AS (SELECT u.*, u.ts - u.ts % 3600 AS ws, m.wm FROM user_behavior u JOIN m USING (seq))
SELECT make_timestamp(ws * 1000000) AS window_start, behavior, count(*) AS events
FROM l WHERE wm IS NULL OR wm < ws + 3600 + 3600
GROUP BY ws, behavior
