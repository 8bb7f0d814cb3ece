WITH pv AS (SELECT ts - ts % 3600 AS h, user_id, item_id FROM user_behavior WHERE behavior = 'pv'),
per_item AS (SELECT h, item_id, count(*) AS n FROM pv GROUP BY 1, 2),
top AS (SELECT h, item_id, n, row_number() OVER (PARTITION BY h ORDER BY n DESC, item_id) AS rk FROM per_item),
tot AS (SELECT h, count(*) AS views, count(DISTINCT user_id) AS visitors FROM pv GROUP BY h)
SELECT make_timestamp(tot.h * 1000000) AS window_start, views, visitors,
       top.item_id AS top_item_id, top.n AS top_item_views
FROM tot JOIN top ON tot.h = top.h AND top.rk = 1
