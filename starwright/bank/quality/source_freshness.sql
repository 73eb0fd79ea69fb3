SELECT table_name, _ingested_at::DATE AS ingest_day, count(*) AS row_count,
    count(*) - count(event_ts) AS untimed_rows, count(*) FILTER (lag_micros < 0) AS early_rows,
    count(*) FILTER (lag_micros > 86_400_000_000) AS late_rows, max(lag_micros) AS max_lag_micros,
    coalesce(max(max(event_ts)) OVER (PARTITION BY table_name ORDER BY ingest_day), '1900-01-01')
        AS high_water_mark
FROM feed_arrivals
GROUP BY table_name, ingest_day
