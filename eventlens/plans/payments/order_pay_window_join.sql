-- Order payments with confirmations of the order in the same five-second window.
SELECT o.order_id,
       make_timestamp((CAST(floor(epoch_us(o.ts) / 5000000.0) AS BIGINT) + 1) * 5000000) AS window_end,
       o.ts AS order_ts, p.ts AS pay_ts, p.pay_channel
FROM order_events o JOIN pay_events p
  ON p.order_id = o.order_id
 AND floor(epoch_us(p.ts) / 5000000.0) = floor(epoch_us(o.ts) / 5000000.0)
WHERE o.event_type = 'pay'
