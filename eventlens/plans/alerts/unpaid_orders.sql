-- Creates with no row of another event type of the order within five
-- seconds either side, both ends included.
SELECT c.order_id, c.ts AS create_ts, c.ts + INTERVAL 5 SECOND AS deadline
FROM order_events c
WHERE c.event_type = 'create'
  AND NOT EXISTS (
    SELECT 1 FROM order_events o
    WHERE o.order_id = c.order_id AND o.event_type <> 'create'
      AND o.ts BETWEEN c.ts - INTERVAL 5 SECOND AND c.ts + INTERVAL 5 SECOND)
