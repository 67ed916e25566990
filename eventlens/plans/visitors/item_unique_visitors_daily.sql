-- Distinct viewers of each item per UTC calendar day.
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, item_id, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
