-- Adjacent failures of a user (fail/success rows in time order, failures
-- first at equal times) at most five seconds apart.
WITH r AS (
  SELECT user_id, event_type, ts,
         lag(event_type) OVER w AS prev_type, lag(ts) OVER w AS prev_ts
  FROM login_events WHERE event_type IN ('fail', 'success')
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_type)
)
SELECT user_id, prev_ts AS first_ts, ts AS second_ts
FROM r
WHERE event_type = 'fail' AND prev_type = 'fail' AND ts - prev_ts <= INTERVAL 5 SECOND
