-- Typed access events of the lines with at least seven single-space
-- separated fields and an exact dd/MM/yyyy:HH:mm:ss time naming a real date.
WITH split AS (
  SELECT string_split(rtrim("value", ' '), ' ') AS f FROM access_lines
)
SELECT f[1] AS ip, f[3] AS user_id,
       try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts,
       f[6] AS method, f[7] AS url
FROM split
WHERE len(f) >= 7
  AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
