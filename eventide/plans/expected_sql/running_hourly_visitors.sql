WITH pv AS (SELECT seq, user_id, ts - ts % 3600 AS h FROM user_behavior WHERE behavior = 'pv'),
firsts AS (SELECT h, user_id, min(seq) AS fseq FROM pv GROUP BY 1, 2)
SELECT pv.seq, pv.user_id, make_timestamp(pv.h * 1000000) AS window_start,
       (SELECT count(*) FROM firsts f WHERE f.h = pv.h AND f.fseq <= pv.seq) AS visitors_so_far
FROM pv
