-- Tokens per word and five-second window of receive time; empty tokens are the word ''.
WITH split AS (
  SELECT arrived_at, "value",
         string_split_regex(regexp_replace("value", '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS t
  FROM text_lines
), tokens AS (
  SELECT arrived_at, CASE WHEN "value" <> '' AND regexp_replace("value", '[ \t\n\x0B\f\r]+$', '') = ''
                          THEN []::VARCHAR[] ELSE t END AS t
  FROM split
), words AS (
  SELECT epoch_us(arrived_at) // 5000000 AS slot, unnest(t) AS word FROM tokens
)
SELECT make_timestamp(slot * 5000000) AS window_start, make_timestamp((slot + 1) * 5000000) AS window_end,
       word, count(*) AS cnt
FROM words GROUP BY ALL
