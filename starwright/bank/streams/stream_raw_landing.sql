SELECT event_ts::DATE AS partition_day, event_name, count(*) AS row_count,
    count(DISTINCT event_id) AS event_count, max(_ingested_at) AS last_ingested_at
FROM src_app_event
GROUP BY ALL
