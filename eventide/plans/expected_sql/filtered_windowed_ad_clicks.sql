WITH n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) ORDER BY seq) AS n
           FROM ad_clicks),
p AS (SELECT province, ts - ts % 5 AS pane, count(*) AS c FROM n WHERE n <= 100 GROUP BY 1, 2)
SELECT make_timestamp((pane + 5 * (i + 1)) * 1000000) AS window_end, province, sum(c)::BIGINT AS clicks
FROM p, range(720) r(i) GROUP BY pane + 5 * (i + 1), province
