WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings)
SELECT id, (n - 1) // 5 + 1 AS group_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(vc)::BIGINT AS vc_sum
FROM r GROUP BY id, (n - 1) // 5 HAVING count(*) = 5
