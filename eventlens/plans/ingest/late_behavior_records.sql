-- Valid topic records whose event time is below the largest event time of
-- the valid records before them in arrival order (timestamp, partition, offset).
WITH split AS (
  SELECT "partition", "offset", "timestamp",
         string_split(regexp_replace(decode("value"), ',+$', ''), ',') AS f
  FROM behavior_records
), typed AS (
  SELECT "partition", "offset", "timestamp", len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS category_id,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS BIGINT) END AS secs
  FROM split
), valid AS (
  SELECT "partition", "offset", "timestamp", make_timestamp(secs * 1000000) AS ts
  FROM typed
  WHERE n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND secs IS NOT NULL
), scanned AS (
  SELECT "partition", "offset", ts,
         max(ts) OVER (ORDER BY "timestamp", "partition", "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM valid
)
SELECT "partition", "offset", ts, max_before,
       (epoch_us(max_before) - epoch_us(ts)) // 1000000 AS lag_seconds
FROM scanned WHERE ts < max_before
