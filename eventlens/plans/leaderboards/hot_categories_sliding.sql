-- Three most viewed categories per one-hour window sliding every five minutes.
WITH views AS (
  SELECT category_id, CAST(floor(epoch_us(ts) / 300000000.0) AS BIGINT) AS pane
  FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL
), counts AS (
  SELECT pane + i AS end_pane, category_id, count(*) AS cnt
  FROM views, range(1, 13) r(i) GROUP BY ALL
)
SELECT make_timestamp(end_pane * 300000000) AS window_end, category_id, cnt,
       CAST(row_number() OVER (PARTITION BY end_pane ORDER BY cnt DESC, category_id) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 3
