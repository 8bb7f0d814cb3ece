SELECT o.order_id, o.tx_id, o.event_time AS pay_time, r.event_time AS receipt_time, r.pay_channel, o.seq AS pay_seq, r.seq AS receipt_seq
FROM order_events o JOIN receipts r ON o.tx_id = r.tx_id WHERE o.event_type = 'pay' AND o.tx_id <> ''
