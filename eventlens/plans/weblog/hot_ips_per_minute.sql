-- Five client addresses with the most requests per one-minute tumbling window.
WITH split AS (
  SELECT string_split(rtrim("value", ' '), ' ') AS f FROM access_lines
), valid AS (
  SELECT f[1] AS ip, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts
  FROM split
  WHERE len(f) >= 7
    AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
), counts AS (
  SELECT epoch_us(ts) // 60000000 AS slot, ip, count(*) AS cnt FROM valid GROUP BY ALL
)
SELECT make_timestamp((slot + 1) * 60000000) AS window_end, ip, cnt,
       CAST(row_number() OVER (PARTITION BY slot ORDER BY cnt DESC, ip) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 5
