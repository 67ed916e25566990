-- One row per whitespace token; trailing separators give no tokens, an
-- empty line one empty token and a line of separators only none.
WITH split AS (
  SELECT line_id, "value",
         string_split_regex(regexp_replace("value", '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS t
  FROM text_lines
), tokens AS (
  SELECT line_id, CASE WHEN "value" <> '' AND regexp_replace("value", '[ \t\n\x0B\f\r]+$', '') = ''
                       THEN []::VARCHAR[] ELSE t END AS t
  FROM split
)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, t[i] AS word
FROM tokens, range(1, len(t) + 1) r(i)
