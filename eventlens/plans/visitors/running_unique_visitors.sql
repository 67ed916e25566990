-- Latest bitmap unique-visitor count per hour once the whole input is read:
-- distinct one-hash offsets (h = (h * 61 + char code) mod 2^29 over the decimal id).
WITH v AS (
  SELECT CAST(floor(epoch_us(ts) / 3600000000.0) AS BIGINT) AS slot,
         list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
                     lambda h, c: (h * 61 + c) % 536870912) AS offset_
  FROM user_behavior WHERE behavior = 'pv'
)
SELECT make_timestamp((slot + 1) * 3600000000) AS window_end, count(DISTINCT offset_) AS uv
FROM v GROUP BY slot
