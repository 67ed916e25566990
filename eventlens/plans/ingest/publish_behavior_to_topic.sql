-- One comma-separated record per behaviour row; null fields are written empty.
SELECT concat_ws(',', CAST(user_id AS VARCHAR), CAST(item_id AS VARCHAR),
                 coalesce(CAST(category_id AS VARCHAR), ''), coalesce(behavior, ''),
                 CAST(epoch(ts) AS BIGINT)::VARCHAR) AS "value",
       'hotitems' AS topic
FROM user_behavior
