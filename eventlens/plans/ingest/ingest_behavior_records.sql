-- Typed rows of the topic records whose value is a valid behaviour line.
-- Fields split at commas with trailing empty fields dropped; ids and seconds
-- must be sign-and-digits integers in range.
WITH split AS (
  SELECT "partition", "offset",
         string_split(regexp_replace(decode("value"), ',+$', ''), ',') AS f
  FROM behavior_records
), typed AS (
  SELECT "partition", "offset", len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS category_id,
         f[4] AS behavior,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS BIGINT) END AS secs
  FROM split
)
SELECT "partition", "offset", user_id, item_id, category_id, behavior,
       make_timestamp(secs * 1000000) AS ts
FROM typed
WHERE n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND secs IS NOT NULL
