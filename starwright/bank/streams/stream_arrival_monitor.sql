SELECT table_name, date_trunc('hour', _ingested_at) AS window_start, count(*) AS row_count,
    count(*) - count(event_ts) AS untimed_rows, count(*) FILTER (lag_micros < 0) AS early_rows,
    count(*) FILTER (lag_micros > 86_400_000_000) AS late_rows, max(lag_micros) AS max_lag_micros
FROM feed_arrivals
GROUP BY table_name, window_start
