WITH o AS (SELECT id, ts, vc, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS pt FROM sensor_readings),
g AS (SELECT *, sum(CASE WHEN pt IS NULL OR ts - pt > 5 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp((max(ts) + 5) * 1000000) AS session_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum FROM g GROUP BY id, sid
