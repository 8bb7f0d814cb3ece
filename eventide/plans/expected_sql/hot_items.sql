-- Top 5 items by page views per one-hour window sliding five minutes.
WITH pv AS (SELECT item_id, ts - ts % 300 AS pane FROM user_behavior WHERE behavior = 'pv'),
c AS (SELECT pane - 300 * i + 3600 AS we, item_id, count(*) AS views
      FROM pv, range(12) r(i) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY views DESC, item_id) AS rank FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, views
FROM r WHERE rank <= 5
