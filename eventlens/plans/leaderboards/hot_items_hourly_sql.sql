-- Top five view counts per hourly tumbling window, labelled by window start; no item ids.
WITH counts AS (
  SELECT CAST(floor(epoch_us(ts) / 3600000000.0) AS BIGINT) AS slot, item_id, count(*) AS icount
  FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
)
SELECT icount, make_timestamp(slot * 3600000000) AS window_start,
       row_number() OVER (PARTITION BY slot ORDER BY icount DESC) AS row_num
FROM counts QUALIFY row_num <= 5
