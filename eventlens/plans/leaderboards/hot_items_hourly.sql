-- Five most viewed items per hourly tumbling window, ties to the smaller item id.
WITH counts AS (
  SELECT CAST(floor(epoch_us(ts) / 3600000000.0) AS BIGINT) AS slot, item_id, count(*) AS icount
  FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
)
SELECT item_id, icount, make_timestamp((slot + 1) * 3600000000) AS window_end,
       row_number() OVER (PARTITION BY slot ORDER BY icount DESC, item_id) AS row_num
FROM counts QUALIFY row_num <= 5
