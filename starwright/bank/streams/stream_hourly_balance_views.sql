SELECT date_trunc('hour', event_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    platform_code, count(DISTINCT (event_id, event_ts)) AS view_count
FROM src_app_event
WHERE event_name = 'BALANCE_VIEW' AND _ingested_at <= event_ts + INTERVAL 24 HOUR
GROUP BY window_start, platform_code
