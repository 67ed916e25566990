-- Three most viewed items within each category per hourly tumbling window.
WITH counts AS (
  SELECT CAST(floor(epoch_us(ts) / 3600000000.0) AS BIGINT) AS slot, category_id, item_id, count(*) AS cnt
  FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY ALL
)
SELECT make_timestamp((slot + 1) * 3600000000) AS window_end, category_id, item_id, cnt,
       CAST(row_number() OVER (PARTITION BY slot, category_id ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 3
