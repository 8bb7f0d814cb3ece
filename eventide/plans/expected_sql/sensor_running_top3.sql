WITH r AS (SELECT seq, id, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings WHERE vc IS NOT NULL),
t AS (SELECT a.seq, a.id, a.n, list_sort(list(b.vc), 'DESC') AS l FROM r a JOIN r b ON a.id = b.id AND b.n <= a.n GROUP BY a.seq, a.id, a.n)
SELECT seq, id, l[1] AS top_1, l[2] AS top_2, l[3] AS top_3 FROM t
