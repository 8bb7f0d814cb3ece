WITH e AS (SELECT *, min(CASE WHEN event_type = 'pay' THEN {'t': event_time, 's': seq} END)
                       OVER (PARTITION BY order_id ORDER BY event_time, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nx
           FROM order_events)
SELECT order_id, seq AS create_seq, event_time AS create_time,
       CASE WHEN nx IS NOT NULL AND nx.t - event_time < 900 THEN 'matched' ELSE 'timeout' END AS status,
       CASE WHEN nx IS NOT NULL AND nx.t - event_time < 900 THEN nx.t END AS pay_time
FROM e WHERE event_type = 'create'
