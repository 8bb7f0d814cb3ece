SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS views
FROM user_behavior WHERE behavior = 'pv' GROUP BY ts - ts % 3600
