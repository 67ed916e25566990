-- Access log lines that cannot be parsed, verbatim, with the first problem found.
WITH split AS (
  SELECT "value", string_split(rtrim("value", ' '), ' ') AS f FROM access_lines
), judged AS (
  SELECT "value",
         CASE WHEN len(f) < 7 OR rtrim("value", ' ') = '' THEN 'fewer than seven fields'
              WHEN NOT regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN 'time is not dd/MM/yyyy:HH:mm:ss'
              WHEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NULL THEN 'no such calendar time' END AS reason
  FROM split
)
SELECT * FROM judged WHERE reason IS NOT NULL
