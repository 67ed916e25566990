-- Non-uninstall events per five-second window sliding every second.
WITH kept AS (
  SELECT epoch_us(ts) // 1000000 AS pane
  FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'
)
SELECT make_timestamp((pane + i - 5) * 1000000) AS window_start,
       make_timestamp((pane + i) * 1000000) AS window_end,
       count(*) AS cnt
FROM kept, range(1, 6) r(i)
GROUP BY ALL
