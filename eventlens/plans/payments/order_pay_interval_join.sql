-- Order payments with every confirmation of the order within five seconds either way.
SELECT o.order_id, o.ts AS order_ts, p.pay_channel, p.ts AS pay_ts
FROM order_events o JOIN pay_events p
  ON p.order_id = o.order_id
 AND p.ts BETWEEN o.ts - INTERVAL 5 SECOND AND o.ts + INTERVAL 5 SECOND
WHERE o.event_type = 'pay'
