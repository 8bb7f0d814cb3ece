WITH p AS (SELECT province, ts - ts % 5 AS pane, count(*) AS c FROM ad_clicks GROUP BY 1, 2)
SELECT make_timestamp((pane + 5 * (i + 1)) * 1000000) AS window_end, province, sum(c)::BIGINT AS clicks
FROM p, range(720) r(i) GROUP BY pane + 5 * (i + 1), province
