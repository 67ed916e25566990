-- Viewers of each item, and those with a later cart or buy event of the same item.
WITH viewers AS (
    SELECT item_id, user_id, min(ts) AS viewed
    FROM user_behavior
    WHERE behavior = 'pv'
    GROUP BY item_id, user_id
)
SELECT
    item_id,
    count(*) AS viewers,
    count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM user_behavior e
        WHERE e.item_id = v.item_id AND e.user_id = v.user_id AND e.behavior = 'cart' AND e.ts >= v.viewed
    )) AS carted,
    count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM user_behavior e
        WHERE e.item_id = v.item_id AND e.user_id = v.user_id AND e.behavior = 'buy' AND e.ts >= v.viewed
    )) AS bought
FROM viewers v
GROUP BY item_id
