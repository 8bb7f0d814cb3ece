WITH s AS (SELECT *, sum(CASE WHEN event_type = 'success' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS streak
           FROM login_events),
f AS (SELECT *, lag(seq) OVER w AS pseq, lag(event_time) OVER w AS ptime, row_number() OVER w AS m
      FROM s WHERE event_type = 'fail' WINDOW w AS (PARTITION BY user_id, coalesce(streak, 0) ORDER BY seq)),
hits AS (SELECT *, row_number() OVER (PARTITION BY user_id, coalesce(streak, 0) ORDER BY m) AS k FROM f
         WHERE pseq IS NOT NULL AND event_time - ptime <= 2)
SELECT user_id, pseq AS first_seq, ptime AS first_time, seq, event_time FROM hits WHERE k = 1
