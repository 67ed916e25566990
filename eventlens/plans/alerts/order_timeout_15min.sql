-- Each create judged by the next row of its order (by ts, then event type):
-- a pay less than fifteen minutes later matches, nothing next or a row fifteen minutes or
-- more later times out, and another event sooner gives no row.
WITH r AS (
  SELECT order_id, event_type, ts,
         lead(event_type) OVER w AS next_type, lead(ts) OVER w AS next_ts
  FROM order_events
  WINDOW w AS (PARTITION BY order_id ORDER BY ts, event_type)
), judged AS (
  SELECT order_id,
         CASE WHEN next_ts IS NULL OR next_ts - ts >= INTERVAL 15 MINUTE THEN 'timeout'
              WHEN next_type = 'pay' THEN 'matched' END AS status,
         ts AS start_ts, next_ts
  FROM r WHERE event_type = 'create'
)
SELECT order_id, status, start_ts,
       CASE WHEN status = 'matched' THEN next_ts END AS end_ts
FROM judged WHERE status IS NOT NULL
