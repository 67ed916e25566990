-- Hourly figures of all event feeds, one row per hour in which anything was counted.
WITH requests AS (
  SELECT try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts
  FROM (SELECT string_split(rtrim("value", ' '), ' ') AS f FROM access_lines)
  WHERE len(f) >= 7 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
), figures AS (
  SELECT epoch_us(ts) AS us, CASE behavior WHEN 'pv' THEN 'page_views' ELSE 'purchases' END AS figure,
         CASE behavior WHEN 'pv' THEN user_id END AS visitor
  FROM user_behavior WHERE behavior IN ('pv', 'buy')
  UNION ALL SELECT epoch_us(ts), 'requests', NULL FROM requests WHERE ts IS NOT NULL
  UNION ALL SELECT epoch_us(ts), 'installs', NULL FROM marketing_events WHERE behavior = 'INSTALL'
  UNION ALL SELECT epoch_us(ts), 'failed_logins', NULL FROM login_events WHERE event_type = 'fail'
  UNION ALL SELECT epoch_us(ts), event_type, NULL FROM order_events WHERE event_type IN ('create', 'pay')
  UNION ALL SELECT epoch_us(ts), 'confirmations', NULL FROM pay_events
)
SELECT make_timestamp((CAST(floor(us / 3600000000.0) AS BIGINT) + 1) * 3600000000) AS window_end,
       count(*) FILTER (figure = 'page_views') AS page_views,
       count(DISTINCT visitor) AS visitors,
       count(*) FILTER (figure = 'purchases') AS purchases,
       count(*) FILTER (figure = 'requests') AS requests,
       count(*) FILTER (figure = 'installs') AS installs,
       count(*) FILTER (figure = 'failed_logins') AS failed_logins,
       count(*) FILTER (figure = 'create') AS orders_created,
       count(*) FILTER (figure = 'pay') AS orders_paid,
       count(*) FILTER (figure = 'confirmations') AS confirmations
FROM figures GROUP BY 1
