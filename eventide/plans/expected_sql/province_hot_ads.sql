WITH p AS (SELECT province, ad_id, ts - ts % 300 AS pane FROM ad_clicks),
c AS (SELECT pane - 300 * i + 3600 AS we, province, ad_id, count(*) AS clicks FROM p, range(12) r(i) GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY we, province ORDER BY clicks DESC, ad_id) AS rank FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, province, rank::INTEGER AS rank, ad_id, clicks FROM k WHERE rank <= 3
