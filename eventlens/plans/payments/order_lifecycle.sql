-- Earliest creation, payment, cancellation and confirmation of each order in either feed.
WITH orders AS (
  SELECT order_id, min(ts) FILTER (event_type = 'create') AS created_at, min(ts) FILTER (event_type = 'pay') AS paid_at,
         min(ts) FILTER (event_type = 'cancel') AS cancelled_at
  FROM order_events GROUP BY order_id
), confirmed AS (
  SELECT order_id, min(ts) AS confirmed_at FROM pay_events GROUP BY order_id
), channels AS (
  SELECT c.order_id, confirmed_at, min(pay_channel) AS pay_channel
  FROM confirmed c JOIN pay_events p ON p.order_id = c.order_id AND p.ts = c.confirmed_at
  GROUP BY ALL
)
SELECT order_id, created_at, paid_at, cancelled_at, confirmed_at, pay_channel
FROM orders FULL JOIN channels USING (order_id)
