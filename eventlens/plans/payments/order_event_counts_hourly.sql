-- Order events per hourly tumbling window and verbatim event type.
SELECT make_timestamp((CAST(floor(epoch_us(ts) / 3600000000.0) AS BIGINT) + 1) * 3600000000) AS window_end,
       event_type, count(*) AS cnt
FROM order_events GROUP BY ALL
