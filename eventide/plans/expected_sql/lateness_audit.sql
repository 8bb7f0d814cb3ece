WITH s AS (SELECT DISTINCT seq, ts FROM user_behavior),
m AS (SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1800 AS wm FROM
      (SELECT seq, max(ts) AS ts FROM s GROUP BY seq)),
l AS (SELECT u.seq, u.ts, u.ts - u.ts % 3600 + 3600 AS we, m.wm FROM user_behavior u JOIN m USING (seq))
SELECT seq, ts, make_timestamp(we * 1000000) AS window_end,
       CASE WHEN wm IS NULL OR wm < we THEN 'on_time' WHEN wm < we + 3600 THEN 'late' ELSE 'too_late' END AS status
FROM l
