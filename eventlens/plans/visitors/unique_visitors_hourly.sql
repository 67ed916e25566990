-- Exact distinct viewers per hourly tumbling window.
WITH v AS (
  SELECT user_id, CAST(floor(epoch_us(ts) / 3600000000.0) AS BIGINT) AS slot
  FROM user_behavior WHERE behavior = 'pv'
)
SELECT make_timestamp(slot * 3600000000) AS window_start,
       make_timestamp((slot + 1) * 3600000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM v GROUP BY slot
