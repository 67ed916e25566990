-- Exact distinct viewers per one-hour window sliding every five seconds (720 windows per view).
WITH v AS (
  SELECT DISTINCT user_id, CAST(floor(epoch_us(ts) / 5000000.0) AS BIGINT) AS pane
  FROM user_behavior WHERE behavior = 'pv'
)
SELECT make_timestamp((pane + i) * 5000000) AS window_end, count(DISTINCT user_id) AS uv
FROM v, range(1, 721) r(i) GROUP BY pane + i
