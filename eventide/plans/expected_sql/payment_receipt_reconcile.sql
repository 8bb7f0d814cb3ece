WITH p AS (SELECT order_id, tx_id, event_time AS pt, row_number() OVER (PARTITION BY tx_id ORDER BY seq) AS i
           FROM order_events WHERE event_type = 'pay' AND tx_id <> ''),
r AS (SELECT tx_id, pay_channel, event_time AS rt, row_number() OVER (PARTITION BY tx_id ORDER BY seq) AS i FROM receipts),
j AS (SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.pt, r.rt, r.pay_channel,
             p.pt IS NOT NULL AND r.rt IS NOT NULL AND r.rt - p.pt BETWEEN -5 AND 10 AS ok, p.i AS pi, r.i AS ri
      FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id AND p.i = r.i)
SELECT 'matched' AS status, tx_id, order_id, pt AS pay_time, rt AS receipt_time, pay_channel FROM j WHERE ok
UNION ALL SELECT 'no_receipt', tx_id, order_id, pt, NULL, NULL FROM j WHERE NOT ok AND pi IS NOT NULL
UNION ALL SELECT 'no_payment', tx_id, NULL, NULL, rt, pay_channel FROM j WHERE NOT ok AND ri IS NOT NULL
