WITH arrivals AS (
    SELECT process_name, event_ts, min(_ingested_at) OVER deliveries AS arrived_at
    FROM event_rows
    WINDOW deliveries AS (PARTITION BY feed, event_id)
    QUALIFY age = min(age) OVER deliveries
),
cuts AS (
    SELECT *, unnest([TIMESTAMPTZ '2024-01-01', TIMESTAMPTZ '2024-02-01']) AS cut_ts FROM processes
),
marks AS (
    SELECT process_name, fact_name, cut_ts,
        coalesce(max(event_ts) FILTER (arrived_at < cut_ts), '1900-01-01') AS high_water_mark
    FROM cuts LEFT JOIN arrivals USING (process_name)
    GROUP BY process_name, fact_name, cut_ts
)
SELECT fact_name, cut_ts, high_water_mark,
    count(arrived_at) FILTER (event_ts > high_water_mark) AS newer_events,
    count(arrived_at) FILTER (event_ts = high_water_mark) AS tied_events,
    count(arrived_at) FILTER (event_ts < high_water_mark) AS late_events,
    count(arrived_at) FILTER (event_ts IS NULL) AS untimed_events
FROM marks m LEFT JOIN arrivals a ON a.process_name = m.process_name AND arrived_at >= cut_ts
GROUP BY fact_name, cut_ts, high_water_mark
