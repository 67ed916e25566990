-- View count of every item in every one-hour window sliding every five minutes.
WITH views AS (
  SELECT item_id, CAST(floor(epoch_us(ts) / 300000000.0) AS BIGINT) AS pane
  FROM user_behavior WHERE behavior = 'pv'
)
SELECT make_timestamp((pane + i - 12) * 300000000) AS window_start,
       make_timestamp((pane + i) * 300000000) AS window_end,
       item_id, count(*) AS cnt
FROM views, range(1, 13) r(i) GROUP BY ALL
