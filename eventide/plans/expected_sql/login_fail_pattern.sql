WITH r AS (SELECT *, lag(event_type) OVER w AS pt, lag(event_time) OVER w AS ptime, lag(seq) OVER w AS pseq
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq))
SELECT user_id, pseq AS first_seq, ptime AS first_time, seq AS second_seq, event_time AS second_time FROM r
WHERE event_type = 'fail' AND pt = 'fail' AND event_time - ptime < 2
