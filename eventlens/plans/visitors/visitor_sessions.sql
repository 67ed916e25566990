-- Visits of each user; a row more than 30 minutes after the user's previous one begins a new visit.
WITH steps AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000, true) AS begins
  FROM user_behavior WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), visits AS (
  SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM steps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'buy') AS purchases,
       count(DISTINCT item_id) AS items
FROM visits GROUP BY user_id, visit
