WITH m AS (SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1800 AS wm FROM
      (SELECT seq, max(ts) AS ts FROM user_behavior GROUP BY seq)),
l AS (SELECT u.*, u.ts - u.ts % 3600 + 3600 AS we, m.wm FROM user_behavior u JOIN m USING (seq))
SELECT user_id, item_id, category_id, behavior, ts, seq, make_timestamp(we * 1000000) AS window_end
FROM l WHERE wm >= we + 3600
