-- Non-uninstall events per channel and behaviour; a row in one-second pane p
-- lies in the five windows ending at panes p+1 .. p+5.
WITH kept AS (
  SELECT channel, behavior, epoch_us(ts) // 1000000 AS pane
  FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'
)
SELECT make_timestamp((pane + i - 5) * 1000000) AS window_start,
       make_timestamp((pane + i) * 1000000) AS window_end,
       channel, behavior, count(*) AS cnt
FROM kept, range(1, 6) r(i)
GROUP BY ALL
