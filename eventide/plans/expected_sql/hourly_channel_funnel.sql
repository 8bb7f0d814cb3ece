WITH e AS (SELECT (ts_ms // 1000) - (ts_ms // 1000) % 3600 AS h, channel, behavior FROM marketing_events
           WHERE behavior IN ('download', 'install', 'update', 'uninstall'))
SELECT make_timestamp(h * 1000000) AS window_start, channel,
       count(*) FILTER (WHERE behavior = 'download') AS downloads,
       count(*) FILTER (WHERE behavior = 'install') AS installs,
       count(*) FILTER (WHERE behavior = 'update') AS updates,
       count(*) FILTER (WHERE behavior = 'uninstall') AS uninstalls
FROM e GROUP BY h, channel
