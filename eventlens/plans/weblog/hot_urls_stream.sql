-- Five most requested URLs per ten minutes, counting lines that came while their window was open.
WITH split AS (
  SELECT delivered_at, string_split(rtrim("value", ' '), ' ') AS f FROM access_deliveries
), lines AS (
  SELECT delivered_at, f[7] AS url,
         CASE WHEN len(f) >= 7 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN epoch_us(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) END AS us
  FROM split
), handovers AS (
  SELECT delivered_at, max(max(us)) OVER (ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000000 AS closed
  FROM lines GROUP BY delivered_at
), panes AS (
  SELECT delivered_at, url, us // 5000000 AS pane, count(*) AS n FROM lines WHERE us IS NOT NULL GROUP BY ALL
), counts AS (
  SELECT pane + i AS end_pane, url, CAST(sum(n) AS BIGINT) AS cnt
  FROM panes JOIN handovers USING (delivered_at), range(1, 121) r(i)
  WHERE closed IS NULL OR (pane + i) * 5000000 > closed
  GROUP BY ALL
)
SELECT make_timestamp(end_pane * 5000000) AS window_end, url, cnt,
       CAST(row_number() OVER (PARTITION BY end_pane ORDER BY cnt DESC, url) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 5
