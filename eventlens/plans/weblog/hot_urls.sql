-- Five most requested URLs per ten-minute window sliding every five seconds.
-- A request in five-second pane p lies in the 120 windows ending at panes p+1 .. p+120.
WITH split AS (
  SELECT string_split(rtrim("value", ' '), ' ') AS f FROM access_lines
), valid AS (
  SELECT f[7] AS url, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts
  FROM split
  WHERE len(f) >= 7
    AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
), counts AS (
  SELECT epoch_us(ts) // 5000000 + i AS end_pane, url, count(*) AS cnt
  FROM valid, range(1, 121) r(i) GROUP BY ALL
)
SELECT make_timestamp(end_pane * 5000000) AS window_end, url, cnt,
       CAST(row_number() OVER (PARTITION BY end_pane ORDER BY cnt DESC, url) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 5
