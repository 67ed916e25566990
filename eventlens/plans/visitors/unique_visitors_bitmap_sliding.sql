-- Distinct bitmap offsets per one-hour window sliding every five seconds.
WITH v AS (
  SELECT DISTINCT CAST(floor(epoch_us(ts) / 5000000.0) AS BIGINT) AS pane,
         list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
                     lambda h, c: (h * 61 + c) % 536870912) AS offset_
  FROM user_behavior WHERE behavior = 'pv'
)
SELECT make_timestamp((pane + i) * 5000000) AS window_end, count(DISTINCT offset_) AS uv
FROM v, range(1, 721) r(i) GROUP BY pane + i
