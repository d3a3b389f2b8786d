SELECT
    hour_start,
    count(*) FILTER (received_at < hour_start + INTERVAL 25 HOUR) AS on_time_rows,
    count(*) - on_time_rows AS late_rows,
    greatest(max(epoch_us(received_at) - epoch_us(changed_at)), 0) // 1000000 AS max_delay_seconds
FROM (SELECT *, to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start FROM order_line_feed)
GROUP BY hour_start
