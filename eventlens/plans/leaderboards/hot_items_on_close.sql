WITH views AS (
  SELECT delivered_at, item_id, ts FROM behavior_deliveries WHERE behavior = 'pv'
), handovers AS (
  SELECT delivered_at, max(max(newest)) OVER (ORDER BY delivered_at) AS after
  FROM (SELECT delivered_at, CASE WHEN behavior = 'pv' THEN ts END AS newest FROM behavior_deliveries)
  GROUP BY delivered_at
), marked AS (
  SELECT delivered_at, after, lag(after) OVER (ORDER BY delivered_at) AS before FROM handovers
), panes AS (
  SELECT delivered_at, item_id, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS pane, count(*) AS n
  FROM views GROUP BY ALL
), counted AS (
  SELECT pane + k * INTERVAL 5 MINUTE AS window_end, item_id, sum(n)::BIGINT AS cnt
  FROM panes JOIN marked USING (delivered_at), range(1, 13) AS r(k)
  WHERE before IS NULL OR pane + k * INTERVAL 5 MINUTE > before
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::INT AS rnk FROM counted
)
SELECT coalesce((SELECT min(delivered_at) FROM marked WHERE after >= window_end),
                (SELECT max(delivered_at) FROM marked)) AS emitted_at,
       window_end, item_id, cnt, rnk
FROM ranked WHERE rnk <= 3
