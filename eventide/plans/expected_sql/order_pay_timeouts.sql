WITH c AS (SELECT order_id, arg_min(event_time, seq) AS ct FROM order_events WHERE event_type = 'create' GROUP BY order_id),
p AS (SELECT order_id, tx_id, event_time AS pt, seq, row_number() OVER (PARTITION BY order_id, seq ORDER BY tx_id) AS cp
      FROM order_events WHERE event_type = 'pay'),
m AS (SELECT p.order_id, arg_min(p.seq, p.seq) AS mseq FROM p JOIN c USING (order_id) WHERE p.pt BETWEEN c.ct AND c.ct + 900 GROUP BY p.order_id),
pm AS (SELECT p.*, m.mseq IS NOT NULL AND p.seq = m.mseq AND p.cp = 1 AS is_match FROM p LEFT JOIN m USING (order_id))
SELECT c.order_id, CASE WHEN pm.order_id IS NULL THEN 'timeout' ELSE 'paid' END AS status, c.ct AS create_time,
       pm.pt AS pay_time, pm.tx_id, pm.seq AS pay_seq
FROM c LEFT JOIN pm ON pm.order_id = c.order_id AND pm.is_match
UNION ALL
SELECT order_id, 'no_order', NULL, pt, tx_id, seq FROM pm WHERE NOT is_match
