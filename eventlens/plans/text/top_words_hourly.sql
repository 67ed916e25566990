-- Ten most frequent non-empty words per hour of receive time; ties by word.
WITH split AS (
  SELECT arrived_at,
         string_split_regex(regexp_replace("value", '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS t
  FROM text_lines
), words AS (
  SELECT epoch_us(arrived_at) // 3600000000 AS slot, unnest(t) AS word FROM split
), counts AS (
  SELECT slot, word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY ALL
)
SELECT make_timestamp((slot + 1) * 3600000000) AS window_end, word, cnt,
       CAST(row_number() OVER (PARTITION BY slot ORDER BY cnt DESC, word) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 10
