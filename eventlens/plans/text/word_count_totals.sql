-- Tokens per word over the whole feed; whitespace tokens as in the word split
-- (trailing separators give no tokens, an empty line one empty token).
WITH split AS (
  SELECT "value",
         string_split_regex(regexp_replace("value", '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS t
  FROM text_lines
), tokens AS (
  SELECT CASE WHEN "value" <> '' AND regexp_replace("value", '[ \t\n\x0B\f\r]+$', '') = ''
              THEN []::VARCHAR[] ELSE t END AS t
  FROM split
)
SELECT t[i] AS word, count(*) AS cnt
FROM tokens, range(1, len(t) + 1) r(i)
GROUP BY ALL
