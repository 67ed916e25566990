-- Three most viewed items per one-hour window sliding every five minutes, from
-- the topic records: values split at commas (trailing empty fields dropped),
-- at least five fields, ids and seconds sign-and-digits integers; field 4 'pv'.
WITH split AS (
  SELECT string_split(regexp_replace(decode("value"), ',+$', ''), ',') AS f
  FROM behavior_records
), typed AS (
  SELECT len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS category_id,
         f[4] AS behavior,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS BIGINT) END AS secs
  FROM split
), views AS (
  SELECT item_id, CAST(floor(secs / 300.0) AS BIGINT) AS pane
  FROM typed
  WHERE n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND secs IS NOT NULL AND behavior = 'pv'
), counts AS (
  SELECT pane + i AS end_pane, item_id, count(*) AS cnt
  FROM views, range(1, 13) r(i) GROUP BY ALL
)
SELECT make_timestamp(end_pane * 300000000) AS window_end, item_id, cnt,
       CAST(row_number() OVER (PARTITION BY end_pane ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 3
