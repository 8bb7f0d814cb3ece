WITH r AS (SELECT id, vc, epoch_us(arrival_ts) AS a FROM sensor_readings),
o AS (SELECT *, lag(a) OVER (PARTITION BY id ORDER BY a) AS pa FROM r),
g AS (SELECT *, sum(CASE WHEN pa IS NULL OR a - pa > 5000000 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY a ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT id, make_timestamp(min(a)) AS session_start, make_timestamp(max(a) + 5000000) AS session_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum FROM g GROUP BY id, sid
