WITH c AS (SELECT order_id, arg_min(event_time, seq) AS ct FROM order_events WHERE event_type = 'create' GROUP BY order_id),
m AS (SELECT p.order_id, arg_min(p.event_time, p.seq) AS pt, arg_min(p.tx_id, p.seq) AS tx
      FROM order_events p JOIN c USING (order_id)
      WHERE p.event_type = 'pay' AND p.event_time BETWEEN c.ct AND c.ct + 900 GROUP BY p.order_id)
SELECT c.order_id, c.ct AS create_time, CASE WHEN m.pt IS NULL THEN 'timeout' ELSE 'paid' END AS status, m.tx AS tx_id,
       CASE WHEN m.pt IS NULL THEN NULL
            WHEN EXISTS (SELECT 1 FROM receipts r WHERE r.tx_id = m.tx AND r.event_time BETWEEN m.pt - 5 AND m.pt + 10) THEN 'confirmed'
            ELSE 'unconfirmed' END AS receipt_status
FROM c LEFT JOIN m USING (order_id)
