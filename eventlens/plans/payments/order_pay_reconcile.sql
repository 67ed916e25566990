-- Earliest order payment and earliest confirmation per order: matched when
-- at most five seconds apart, else each side unmatched on its own.
WITH o AS (
  SELECT order_id, min(ts) AS order_ts FROM order_events WHERE event_type = 'pay' GROUP BY order_id
), p AS (
  SELECT order_id, min(ts) AS pay_ts FROM pay_events GROUP BY order_id
), j AS (
  SELECT coalesce(o.order_id, p.order_id) AS order_id, order_ts, pay_ts,
         order_ts IS NOT NULL AND pay_ts IS NOT NULL
           AND abs(epoch_us(order_ts) - epoch_us(pay_ts)) <= 5000000 AS hit
  FROM o FULL OUTER JOIN p ON o.order_id = p.order_id
)
SELECT order_id, 'matched' AS status, order_ts, pay_ts FROM j WHERE hit
UNION ALL
SELECT order_id, 'unmatched_order', order_ts, NULL FROM j WHERE NOT hit AND order_ts IS NOT NULL
UNION ALL
SELECT order_id, 'unmatched_pay', NULL, pay_ts FROM j WHERE NOT hit AND pay_ts IS NOT NULL
