-- Login alerts of the deadline rule.  The rows of a user between two
-- successes form a run; its first failure sets a deadline five seconds
-- later, which alerts when the success closing the run comes after it (or
-- never comes) and at least two failures of the run came at or before it.
WITH r AS (
  SELECT user_id, event_type, ts,
         sum(CASE WHEN event_type = 'success' THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY ts, event_type
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM login_events WHERE event_type IN ('fail', 'success')
), fails AS (
  SELECT user_id, s AS run, ts FROM r WHERE event_type = 'fail'
), ends AS (
  SELECT user_id, s - 1 AS run, ts AS end_ts FROM r WHERE event_type = 'success'
), firsts AS (
  SELECT user_id, run, min(ts) AS first_fail_ts, min(ts) + INTERVAL 5 SECOND AS alert_ts
  FROM fails GROUP BY ALL
), counted AS (
  SELECT x.user_id, x.run, x.first_fail_ts, x.alert_ts, count(*) AS failures
  FROM firsts x JOIN fails f ON f.user_id = x.user_id AND f.run = x.run AND f.ts <= x.alert_ts
  GROUP BY ALL
)
SELECT c.user_id, c.first_fail_ts, c.alert_ts, CAST(c.failures AS BIGINT) AS failures
FROM counted c LEFT JOIN ends e ON e.user_id = c.user_id AND e.run = c.run
WHERE (e.end_ts IS NULL OR e.end_ts > c.alert_ts) AND c.failures >= 2
