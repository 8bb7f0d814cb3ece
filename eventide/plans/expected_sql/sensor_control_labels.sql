WITH c AS (SELECT epoch_us(ts) AS t, value FROM control_values),
best AS (SELECT t, max(value) AS value FROM c GROUP BY t),
r AS (SELECT seq, id, epoch_us(arrival_ts) AS a FROM sensor_readings),
m AS (SELECT r.seq, r.id, (SELECT value FROM best WHERE best.t <= r.a ORDER BY best.t DESC LIMIT 1) AS v FROM r)
SELECT seq, id, CASE WHEN v = '1' THEN 'switch_1' WHEN v = '2' THEN 'switch_2' ELSE 'other' END AS label FROM m
