-- Installations per day and channel of the device's latest click, and those that a later removal followed.
WITH installs AS (
    SELECT DISTINCT user_id, ts FROM marketing_events WHERE behavior = 'INSTALL'
),
clicks AS (
    SELECT user_id, ts, min(channel) AS channel FROM marketing_events WHERE behavior = 'CLICK' GROUP BY user_id, ts
)
SELECT
    CAST(make_timestamp(epoch_us(i.ts)) AS DATE) AS day,
    c.channel AS source,
    count(*) AS installs,
    count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM marketing_events u WHERE u.user_id = i.user_id AND u.behavior = 'UNINSTALL' AND u.ts > i.ts
    )) AS removed
FROM installs i
ASOF LEFT JOIN clicks c ON i.user_id = c.user_id AND i.ts >= c.ts
GROUP BY 1, 2
