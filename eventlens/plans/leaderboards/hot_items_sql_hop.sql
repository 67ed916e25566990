-- Top three view counts per one-hour window sliding every five minutes; no item ids.
WITH views AS (
  SELECT item_id, CAST(floor(epoch_us(ts) / 300000000.0) AS BIGINT) AS pane
  FROM user_behavior WHERE behavior = 'pv'
), counts AS (
  SELECT pane + i AS end_pane, item_id, count(*) AS icount
  FROM views, range(1, 13) r(i) GROUP BY ALL
)
SELECT icount, make_timestamp(end_pane * 300000000) AS window_end,
       row_number() OVER (PARTITION BY end_pane ORDER BY icount DESC) AS row_num
FROM counts QUALIFY row_num <= 3
