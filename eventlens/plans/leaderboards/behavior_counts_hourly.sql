-- Rows per hourly tumbling window and verbatim behaviour value; null is its own group.
SELECT make_timestamp((CAST(floor(epoch_us(ts) / 3600000000.0) AS BIGINT) + 1) * 3600000000) AS window_end,
       behavior, count(*) AS cnt
FROM user_behavior GROUP BY ALL
