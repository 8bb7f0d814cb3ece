WITH r AS (SELECT *, lag(event_type) OVER w AS pt, lag(event_time) OVER w AS ptime, lag(seq) OVER w AS pseq
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, pseq AS prev_seq, ptime AS prev_time, seq, event_time FROM r
WHERE event_type = 'fail' AND pt = 'fail' AND abs(event_time - ptime) <= 2
