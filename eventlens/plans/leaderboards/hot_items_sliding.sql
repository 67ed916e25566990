-- Three most viewed items per one-hour window sliding every five minutes.
-- A view in five-minute pane p lies in the 12 windows ending at panes p+1 .. p+12.
WITH views AS (
  SELECT item_id, CAST(floor(epoch_us(ts) / 300000000.0) AS BIGINT) AS pane
  FROM user_behavior WHERE behavior = 'pv'
), counts AS (
  SELECT pane + i AS end_pane, item_id, count(*) AS cnt
  FROM views, range(1, 13) r(i) GROUP BY ALL
)
SELECT make_timestamp(end_pane * 300000000) AS window_end, item_id, cnt,
       CAST(row_number() OVER (PARTITION BY end_pane ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 3
