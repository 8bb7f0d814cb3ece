WITH r AS (SELECT seq, id, vc, row_number() OVER w AS n, sum(vc) OVER w AS s FROM sensor_readings
           WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *, lag(s) OVER (PARTITION BY id ORDER BY n) AS old FROM r)
SELECT seq, true AS is_add, id, s::BIGINT AS vc_sum FROM p WHERE n = 1
UNION ALL SELECT seq, false, id, old::BIGINT FROM p WHERE n > 1 AND old IS DISTINCT FROM s
UNION ALL SELECT seq, true, id, s::BIGINT FROM p WHERE n > 1 AND old IS DISTINCT FROM s
