-- Ten most bought items per UTC calendar day, ties to the smaller item id.
WITH counts AS (
  SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, item_id, count(*) AS cnt
  FROM user_behavior WHERE behavior = 'buy' GROUP BY ALL
)
SELECT day, item_id, cnt,
       CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 10
